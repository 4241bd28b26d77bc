-- Review or failed days still missing a sign-off.
SELECT call_date, drift_status, drift_pct,
       CASE WHEN tech_signoff_at IS NULL AND ops_signoff_at IS NULL THEN 'both'
            WHEN tech_signoff_at IS NULL THEN 'tech' ELSE 'ops' END AS missing,
       tech_approver, ops_approver, final_decision
FROM validation_days
WHERE drift_status IN ('review_required', 'failed')
  AND (tech_signoff_at IS NULL OR ops_signoff_at IS NULL)
