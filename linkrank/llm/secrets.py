"""Finding secrets: fixed patterns, plus character Markov models that tell random strings from ordinary identifiers.

Two first-order models give the probability of each character after the one before it, one for random strings and one
for identifiers and words.  Unbroken runs of characters whose log-likelihood ratio favours the random model are
reported beside the pattern matches.  Everything is a built-in column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.arrays import bind

#: Pattern, group whose length counts and its least length; matches with a shorter group are dropped.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: What the Markov models judge: whole runs of 20 or more characters, and shorter ones that have a letter, and a digit or
#: capital after the first character; lower-case letters alone are too few there to tell a key from a rare word.
#: Assignments come first, so that no run starts inside one.
_IN_RUN = "[A-Za-z0-9+/_=-]"
RUN = rf"{PATTERNS['assign'][0]}|(?<!{_IN_RUN})(?:(?=[0-9+/_=-]*[A-Za-z])(?={_IN_RUN}[a-z+/_=-]*[A-Z0-9]){_IN_RUN}{{8,}}|{_IN_RUN}{{20,}})"
#: Matches of it that the patterns have found already.
KNOWN = rf"^(?:{PATTERNS['assign'][0]}|{PATTERNS['access'][0]}$|{PATTERNS['hex'][0]}$)"
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]
MASK = "[secret]"
SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"
#: Matches whose places are worked out together.
BLOCK = 256


def _spans(text: Column, pattern: str, kind: int, keep) -> Column:
    """Spans of the pattern's matches, in code points; ``keep(text, pattern)`` says for each match whether it counts."""
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, m: F.struct(gap.alias("gap"), m.alias("match")),
    )
    parts = F.zip_with(
        parts,
        keep(text, pattern),
        lambda p, k: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("size"), k.alias("keep")),
    )
    none = F.lit(None).cast(SPANS)
    taken = lambda p: p["gap"] + F.coalesce(p["size"], F.lit(0))

    def blocks(held: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(held), F.lit(BLOCK)), lambda i: F.slice(held, i, BLOCK))

    def walk_all(held: Column) -> Column:
        """Walk every block from where the one before it ends, so that no growing list is copied for each match."""
        ends = F.aggregate(
            F.transform(held, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda n, p: n + taken(p))),
            F.array(F.lit(0).cast("long")),
            lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)),
        )
        return F.flatten(F.transform(F.arrays_zip(held.alias("parts"), ends.alias("at")), lambda b: F.when(
            b["parts"].isNotNull(), walk(b["parts"], b["at"])
        ).otherwise(F.array().cast(SPANS))))

    def walk(some: Column, start: Column) -> Column:
        return F.aggregate(
            some,
            F.struct(start.alias("at"), F.array().cast(SPANS).alias("spans")),
            lambda seen, p: F.struct(
                (seen["at"] + taken(p)).alias("at"),
                F.when(
                    F.coalesce(p["keep"], F.lit(False)),
                    F.concat(
                        seen["spans"],
                        F.array(F.struct(
                            (seen["at"] + p["gap"]).alias("start"), F.lit(kind).alias("kind"),
                            (seen["at"] + p["gap"] + p["size"]).alias("end"),
                        )),
                    ).cast(SPANS),
                ).otherwise(seen["spans"]).alias("spans"),
            ),
        )["spans"]

    walked = bind(bind(parts, blocks), walk_all)
    return F.coalesce(F.when(text.rlike(pattern), walked).otherwise(none), F.array().cast(SPANS))


def _long_enough(group: int, least: int):
    return lambda text, pattern: F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda m: F.length(m) >= least
    )


def log_ratio(text: Column, table: Column) -> Column:
    """Log-likelihood ratio of an ASCII string, random model over identifier model; ``table`` is 128 x 128, by rows."""
    return F.aggregate(
        F.transform(F.split(text, ""), F.ascii),
        F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")),
        lambda seen, c: F.struct(c.alias("last"), (seen["sum"] + table[seen["last"] * 128 + c]).alias("sum")),
    )["sum"]


def fit(samples: DataFrame) -> list[float]:
    """Fit both models to ``samples`` (``text, random boolean``) and return the table of log-likelihood ratios.

    Entry ``128 * a + b`` belongs to character b after character a; row 0 holds first characters.  Only ASCII characters
    count.  Transitions that neither sample shows are close to neutral.  Null rows are ignored.
    """
    codes = F.transform(F.split("text", ""), F.ascii)
    pairs = F.zip_with(F.concat(F.array(F.lit(0)), codes), codes, lambda a, b: a * 128 + b)
    counts = (
        samples.filter("text != '' and random is not null and not text rlike '[^\\\\x01-\\\\x7F]'")
        .select("random", F.explode(pairs).alias("pair"))
        .filter("pair is not null")
        .groupBy("random", "pair")
        .count()
    )
    seen = {(r["random"], r["pair"]): r["count"] for r in counts.collect()}  # two tables of 128 x 128 at most
    logs = {}
    for kind in (True, False):
        for a in range(128):
            row = [seen.get((kind, 128 * a + b), 0) + 0.5 for b in range(128)]
            logs[kind, a] = [math.log(n / sum(row)) for n in row]
    return [round(x - y, 4) for a in range(128) for x, y in zip(logs[True, a], logs[False, a])]


def random_strings(rows: DataFrame, seed: Column) -> DataFrame:
    """Label 1 of the training data: strings of random letters, digits and hex, three from each row's seed."""
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    made = F.array(F.substring(digest, 1, 40), base64, F.regexp_replace(base64, "[+/]", ""))
    return rows.select(F.explode(made).alias("text"), F.lit(True).alias("random"))


def ordinary_strings(docs: DataFrame) -> DataFrame:
    """Label 0 of the training data: the words of ``docs`` and pairs of them joined as identifiers are."""
    plain = F.coalesce("text", F.lit(""))
    for pattern, _, _ in PATTERNS.values():
        plain = F.regexp_replace(plain, pattern, " ")
    words = F.regexp_extract_all(plain, F.lit("[A-Za-z][A-Za-z0-9_-]{2,}"), F.lit(0))
    lower = F.lower("word")
    forms = F.array(
        lower,
        F.upper("word"),
        F.concat(lower, F.initcap("word")),
        *[F.concat_ws(mark, lower, lower) for mark in "_-/"],
    )
    return docs.select(F.explode(words).alias("word")).select(
        F.explode(forms).alias("text"), F.lit(False).alias("random")
    )


def fit_to_corpus(docs: DataFrame, max_texts: int = 200) -> list[float]:
    """Fit the models to random strings and to the words of at most ``max_texts`` texts, those with the least hashes."""
    seeds = docs.filter("text is not null").select(F.xxhash64("text").alias("seed"))
    least = [r["seed"] for r in seeds.distinct().orderBy("seed").limit(max_texts).collect()]
    sample = docs.select("text").filter(F.xxhash64("text") <= max(least, default=0)).distinct()
    return fit(random_strings(sample, F.xxhash64("text")).union(ordinary_strings(sample)))


def find_secrets(docs: DataFrame, table: list[float], least_ratio: float = 12.0) -> DataFrame:
    """Add ``spans``, all secrets of each text in order of start and kind, to ``docs``, which has a column ``text``.

    A span holds ``start`` and ``end`` (exclusive) in code points and ``kind``, its place in ``KINDS``.  Matches of one
    pattern never overlap, those of different patterns may.  A run that the models call random is added unless a
    pattern matches all of it.  A null or empty text has no spans.  A column ``spans`` of ``docs`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    ratios = F.split(F.lit(",".join(map(str, table))), ",").cast("array<double>")
    by_pattern = [
        _spans(text, p, i, _long_enough(group, least)) for i, (p, group, least) in enumerate(PATTERNS.values())
    ]
    by_model = _spans(
        text,
        RUN,
        len(PATTERNS),
        lambda text, pattern: F.transform(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda m: F.when(~m.rlike(KNOWN), log_ratio(m, ratios) >= least_ratio).otherwise(False),
        ),
    )
    return docs.withColumn("spans", F.array_sort(F.concat(*by_pattern, by_model).cast(SPANS)))


def write_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def mask_secrets(found: DataFrame) -> DataFrame:
    """Put ``[secret]`` in place of every span of ``text`` (spans that overlap count as one), and drop ``spans``."""
    masked = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda seen, s: F.struct(
            F.greatest(seen["at"], s["end"]).alias("at"),
            F.when(s["start"] < seen["at"], seen["parts"]).otherwise(F.concat(
                seen["parts"],
                F.array(
                    F.substring(F.col("text"), seen["at"].cast("int") + 1, (s["start"] - seen["at"]).cast("int")),
                    F.lit(MASK),
                ),
            )).alias("parts"),
        ),
        lambda seen: F.concat(
            F.array_join(seen["parts"], ""), F.substring(F.col("text"), seen["at"].cast("int") + 1, F.length("text"))
        ),
    )
    return found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))).drop("spans")
