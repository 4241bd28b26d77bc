"""Periodic runs and conversation repair against brute force."""

from __future__ import annotations

import random
import re

import pytest

from callboard.llm import conversations, periodic_runs


def runs_by_hand(words: list[str], min_words: int, min_repeats: int) -> tuple[list, str]:
    runs, kept = [], [True] * len(words)
    for p in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            run = words[start:end + p]
            if len(run) >= max(min_words, min_repeats * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                runs.append((start, len(run), p))
                kept[start + p:end + p] = [False] * (len(run) - p)
            start = end + 1
    return sorted(runs), " ".join(w for w, k in zip(words, kept) if k)


@pytest.mark.parametrize("limits", [(6, 4), (10, 3)])
def test_runs_equal_brute_force(spark, make_docs, limits):
    rng = random.Random(7)
    texts = [None, "", " \t", "a", "a " * 5, "a " * 6, "b c d e f g h " * 3000, "é x \x0b" * 9]
    for _ in range(400):
        words = []
        while len(words) < rng.choice((1, 20, 90)):
            part = [rng.choice("ab" if rng.random() < .6 else "abcdefgh") for _ in range(rng.randrange(1, 14))]
            words += (part * 7)[:rng.randrange(1, 60)]
        texts.append(rng.choice((" ", "\n\t")).join(words))
    docs = make_docs(*texts, *texts[-3:]).selectExpr("*", "1 as runs", "2 as collapsed")
    rows = {r.doc_id: r for r in periodic_runs.periodic_runs(docs, *limits).collect()}
    assert len(rows) == len(texts) + 3
    for i, text in enumerate([*texts, *texts[-3:]]):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        if len(words) < 1000:
            assert ([tuple(r) for r in rows[i].runs], rows[i].collapsed) == runs_by_hand(words, *limits)
    assert [tuple(r) for r in rows[6].runs] == [(0, 21000, 7)] and rows[6].collapsed == "b c d e f g h"
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def cheapest_by_hand(initials: list[str], faults: list[str | None]) -> tuple[int, str, str]:
    """Cost, letters and resulting initials over all sequences of edits."""
    best = [(3 * len(initials), "D" * len(initials), "")]

    def go(i: int, out: str, letters: str, cost: int) -> None:
        if cost > best[0][0] or not re.fullmatch("s?(ua)*u?", out):
            return
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", out):
            best[0] = min(best[0], (cost, letters, out))
        if not letters.endswith("II"):
            for role in "ua":
                go(i, out + role, letters + "I", cost + 2)
        if i < len(initials):
            go(i + 1, out, letters + "D", cost + 3)
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                if initials[i]:
                    go(i + 1, out + initials[i], letters + "K", cost + extra)
                for role in "ua":
                    go(i + 1, out + role, letters + "R", cost + 2 + extra)

    go(0, "", "", 0)
    return best[0]


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    roles = {"s": "system", "u": "user", "a": "assistant", "": "", "t": "tool"}
    for _ in range(400):
        initials = rng.choices(["s", "u", "a", "", "t"], [1, 3, 3, .3, .3], k=rng.randrange(6))
        faults = rng.choices([None, "truncated", "blank", "duplicate"], [4, 1, 1, 1], k=len(initials))
        cost, letters, out = cheapest_by_hand(initials, faults)
        assert conversations.cheapest_edits(initials, faults) == (cost, letters)
        assert "".join(t["role"][0] for t in conversations.edited([(roles[i], "x") for i in initials], letters)) == out


def test_conversations_are_repaired(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello"), (1, 3, "assistant", "Hello"), (1, 4, "user", " "),
             (2, None, "user", "A?"), (2, 5, "user", "B?"), (2, 9, None, None), (None, 1, "assistant", "Alone!"),
             *[(3, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]]
    rows = {r.conv_id: r for r in conversations.repaired(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").selectExpr("*", "0 as cost").repartition(3)).collect()}
    assert tuple(rows[1])[1:8] == (1, 1, 1, 1, 1, 7, "KKKDD")
    assert [tuple(t) for t in rows[1].repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello")]
    assert tuple(rows[2])[1:8] == (3, 1, 0, 0, 2, 5, "KRD")
    assert [tuple(t) for t in rows[2].repaired] == [("user", "A?"), ("assistant", "B?")]
    assert rows[None].audit == "IK" and rows[3].audit == "K" * 3000 and len(rows[3].repaired) == 3000
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conversations.repaired(empty).count() == 0
