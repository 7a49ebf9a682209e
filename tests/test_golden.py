"""Golden scores: a 2,427-page corpus whose small subgraphs reproduce the
published scores of the classic wiki ranking job to the last digit."""

from __future__ import annotations

from line_frames import lines_df

from linkrank.plans.corpus import rank_lines

GOLDEN_LINES = [
    "<title>Self3</title>[[Self3]][[Twice]][[Twice]]",
    "<title>Twice</title>",
    "<title>Self2</title>[[Self2]][[Missing]]",
    "<title>One</title>",
    "<title>Two</title>",
    "<title>Src1</title>[[One]]",
    "<title>Src2</title>[[Two]]",
    "<title>Src3</title>[[Two]]",
] + [f"<title>Pad{i}</title>" for i in range(2419)]

# Published scores after ten steps with N = 2427.
GOLDEN_SCORES = {
    "Two": 0.405,
    "One": 0.27749999999999997,
    "Twice": 0.2686032582466615,
    "Self2": 0.2608194896101225,
    "Self3": 0.20930162912333075,
}


def test_golden_scores(spark):
    ranks = dict(rank_lines(lines_df(spark, GOLDEN_LINES), pos_col="pos").ranking().collect())
    assert len(ranks) == 2427
    assert "Missing" not in ranks
    for title, score in GOLDEN_SCORES.items():
        assert ranks[title] == score, title
    others = {t: r for t, r in ranks.items() if t not in GOLDEN_SCORES}
    assert set(others.values()) == {0.15}


def test_golden_top_of_ranking(spark, scratch):
    from linkrank.sources.text_sinks import write_ranking

    ranks = rank_lines(lines_df(spark, GOLDEN_LINES), pos_col="pos").ranking()
    out = f"{scratch}/ranking"
    write_ranking(ranks, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines[:5] == [
        "Two\t0.405",
        "One\t0.27749999999999997",
        "Twice\t0.2686032582466615",
        "Self2\t0.2608194896101225",
        "Self3\t0.20930162912333075",
    ]
