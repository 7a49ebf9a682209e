"""Small inputs that several test modules share."""

from __future__ import annotations

# A graph with a repeated link, a missing target, a self-link, a page without
# links, a page nobody links to and a line without a title.
FIVE_PAGES = [
    "<title>A</title> [[B]] [[C]] [[B]] [[Missing]]",
    "<title>B</title> [[C]]",
    "<title>C</title> [[A]] [[C]] [[D]]",
    "<title>D</title> no links",
    "<title>E</title> [[A]]",
    "no title [[A]]",
]

EXPECTED = {
    # title: (out_degree, seed, step 1, step 2, step 10)
    "A": (4, 0.2, 0.37666666666666665, 0.39626388888888886, 0.4982080444367386),
    "B": (1, 0.2, 0.235, 0.3100833333333333, 0.36108484785839357),
    "C": (3, 0.2, 0.4191666666666667, 0.5485555555555555, 0.7823238208510279),
    "D": (0, 0.2, 0.20666666666666667, 0.26876388888888886, 0.37070804443673866),
    "E": (1, 0.2, 0.15, 0.15, 0.15),
}


def lines_df(spark, texts):
    """A ``pos, value`` DataFrame with ``pos`` the 1-based line number."""
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "pos long, value string")
