"""Periodic runs against their definition, tried for every period and place."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from supplylens.llm.periodic_runs import collapsed, find_runs, periodic_runs


def every_run(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of runs, from the longest match at each lag."""
    smallest: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words)):
        at = lag
        while at < len(words):
            first = at
            while at < len(words) and words[at] == words[at - lag]:
                at += 1
            if at > first:
                smallest.setdefault((first - lag, at - first + lag), lag)
            at += 1
    return sorted(((s, n, q) for (s, n), q in smallest.items() if n >= max(6, 4 * q)), key=lambda r: (r[0], r[2]))


PHRASES = st.lists(st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=18), st.integers(1, 7), st.integers(0, 5)), max_size=5)


@settings(max_examples=400, deadline=None)
@given(PHRASES)
def test_runs_equal_their_definition(phrases):
    words = [w for phrase, times, more in phrases for w in phrase * times + phrase[:more]]
    assert find_runs(words) == every_run(words)


def test_long_periods_and_very_long_texts():
    phrase = [b"%d" % i for i in range(700)]
    assert find_runs([b"x", *phrase * 5, b"y"]) == [(1, 3500, 700)]
    assert find_runs(phrase * 3) == []
    assert find_runs([b"no"] * 300_000) == [(0, 300_000, 1)]


def test_odd_documents(spark):
    # Made-up texts: null, empty, white space only, too short, and runs between other words.
    texts = {1: None, 2: "", 3: " \n ", 4: "no no no no no", 5: "oh  no no\tno no no no ", 6: "a b a b a b a b  c"}
    rows = [(i, t, "x", 0) for i, t in [*texts.items(), (5, texts[5])]]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string, start int")).collect()
    assert len(found) == 7
    by_id = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found}
    assert by_id[1] == by_id[2] == by_id[3] == (0, [], "")
    assert by_id[4] == (5, [], "no no no no no")
    assert by_id[5] == (7, [(1, 6, 1)], "oh no")
    assert by_id[6] == (9, [], "a b a b a b a b  c")
    assert periodic_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_overlapping_runs_each_keep_their_first_period():
    words = b"a a a a a a b a a a a a a b a a a a a a b a a a a a a b".split()
    runs = find_runs(words)
    assert runs == every_run(words) and len(runs) == 5
    assert collapsed(words, runs) == "a b"
