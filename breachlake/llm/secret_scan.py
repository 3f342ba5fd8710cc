"""Finding secrets in texts: known forms, and strings too random to be written by hand.

Assignments, access keys and long hexadecimal strings are found by their form. Any other
long string is put through a battery of tests: a chi-squared test of how evenly it uses
its alphabet, a runs test and a test of serial correlation, each for the encoding that
its characters suggest. The chance that an ordinary string of the same length looks as
even is its p-value. Which p-values count is decided over all strings of all texts, by
length class, so that at most a set share of the reported strings are false discoveries.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlake.llm.tables import read_table
from breachlake.session import materialize

#: Secrets known by their form: kind, pattern, the group whose length counts, and its least length.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
KINDS = [kind for kind, *_ in FORMS] + ["random"]

#: Strings that are tested for randomness.
LONG_STRING = r"[A-Za-z0-9+/_-]{20,}"
#: Alphabets of the encodings, and how often two characters of an ordinary string in them agree.
HEX, BASE32, BASE64 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
ORDINARY_AGREEMENT = {HEX: 0.1, BASE32: 0.066, BASE64: 0.066}
#: How much that varies from one ordinary string to the next, beyond chance.
ORDINARY_SPREAD = 0.0012
#: A random string stays within so many standard deviations in each test.
MOST_DEVIATION = 3.5
#: P-values are counted by minus their logarithm, in steps of 1 / this.
STEPS = 20


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often and wherever it is used."""
    return F.transform(F.array(value), then)[0]


def _running(values: Column, join: Callable[[Column, Column], Column], zero: int) -> Column:
    """The running totals of an array of whole numbers, such as sums or maxima.

    Adding to an array copies it, so the array is worked through in blocks of about the
    square root of its length, each from the total of those before it.
    """

    def totals(block: Column, before: Column) -> Column:
        grown = F.aggregate(block, F.array(before), lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x))))
        return F.slice(grown, F.lit(2), F.size(block))

    def in_blocks(values: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(values))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / length).cast("int")), lambda k: F.slice(values, k * length + 1, length))
        before = lambda blocks: F.concat(F.array(F.lit(zero)), totals(F.transform(blocks, lambda b: F.aggregate(b, F.lit(zero), lambda done, x: join(done, x))), F.lit(zero)))
        return _given(blocks, lambda blocks: F.flatten(F.zip_with(blocks, F.slice(before(blocks), F.lit(1), F.size(blocks)), totals)))

    return _given(values, lambda values: F.when(F.size(values) > 0, in_blocks(values)).otherwise(values))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern with their places: ``array<struct<start, end, found>>``, ends exclusive."""
    whole, part = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))

    def placed(steps: Column) -> Column:
        ends = _running(F.transform(steps, lambda s: F.length(s["gap"]) + F.length(s["whole"])), lambda a, b: a + b, 0)
        return F.zip_with(steps, ends, lambda s, end: F.struct((end - F.length(s["whole"])).alias("start"), end.alias("end"), s["part"].alias("found")))

    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    # After the last match comes a gap without one.
    return F.when(text.rlike(pattern), _given(F.filter(steps, lambda s: s["whole"].isNotNull()), placed)).otherwise(none)


def known_spans(text: Column) -> Column:
    """Secrets known by their form, as ``array<struct<start, kind, end>>`` in order; kinds as in ``KINDS``."""
    found = []
    for kind, (_, pattern, group, least) in enumerate(FORMS):
        # A run that is too short is skipped whole, which for a plain run is the same as not matching it.
        pattern = pattern if group else pattern.replace("]+", "]{%d,}" % (least - 4 * pattern.startswith("AKIA")))
        long_enough = F.filter(_matches(text, pattern, group), lambda m: F.length(m["found"]) >= least)
        found.append(F.transform(long_enough, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))))
    return F.array_sort(F.concat(*found))


def _randomness(found: Column, alphabet: str) -> Column:
    """Minus the log of the chance that an ordinary string looks as even; 0 where a test rules randomness out."""
    size, agreement = len(alphabet), ORDINARY_AGREEMENT[alphabet]
    letters = F.split(F.lower(found) if alphabet == HEX else found, "")
    n = F.length(found).cast("double")
    # Ordered pairs of equal characters, counted along the sorted string.
    zero = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("pairs"))

    def count(done: Column, letter: Column) -> Column:
        run = F.when(letter == done["last"], done["run"] + 1).otherwise(0.0)
        return F.struct(letter.alias("last"), run.alias("run"), (done["pairs"] + 2 * run).alias("pairs"))

    pairs = F.aggregate(F.array_sort(letters), zero, count, lambda done: done["pairs"])
    chi_squared = size / n * (pairs + n) - n
    evenness = (chi_squared - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

    start = F.struct(*(F.lit(0.0).alias(c) for c in ("last", "sum", "squares", "products", "high", "runs")))

    def walk(done: Column, letter: Column) -> Column:
        code = F.instr(F.lit(alphabet), letter).cast("double")
        high, was_high = code > size / 2, done["last"] > size / 2
        new_run = (done["last"] == 0) | (high != was_high)
        return F.struct(
            code.alias("last"), (done["sum"] + code).alias("sum"), (done["squares"] + code * code).alias("squares"),
            (done["products"] + code * done["last"]).alias("products"),
            (done["high"] + high.cast("double")).alias("high"), (done["runs"] + new_run.cast("double")).alias("runs"),
        )

    def order(done: Column) -> Column:
        mean_square = done["sum"] * done["sum"] / n
        correlation = F.try_divide(done["products"] - mean_square, done["squares"] - mean_square) * F.sqrt(n)
        both = 2 * done["high"] * (n - done["high"])
        runs = F.try_divide(done["runs"] - 1 - both / n, F.sqrt(both * (both - n) / (n * n * (n - 1))))
        return (F.abs(correlation) <= MOST_DEVIATION) & (F.abs(runs) <= MOST_DEVIATION)

    random_order = F.aggregate(letters, start, walk, order)
    spread = 2 * n * (n - 1) * agreement * (1 - agreement) + 4 * n * (n - 1) * (n - 2) * ORDINARY_SPREAD
    z = (n * (n - 1) * agreement - pairs) / F.sqrt(spread)
    tail = F.log1p(F.exp(F.least(1.5976 * z + 0.070565 * z * z * z, F.lit(500.0))))  # of the normal distribution, closely
    return F.when((evenness <= MOST_DEVIATION) & F.coalesce(random_order, F.lit(False)), tail).otherwise(0.0)


def tested_strings(text: Column) -> Column:
    """Every long string with its length class and result: ``array<struct<start, end, class, surprise>>``.

    The encoding is the smallest alphabet that holds all characters. Length classes begin
    at 16, 32, 64 and so on, since a longer string tells more.
    """

    def test(match: Column) -> Column:
        found = match["found"]
        surprise = (
            F.when(found.rlike("^([0-9a-f]+|[0-9A-F]+)$"), _randomness(found, HEX))
            .when(found.rlike("^[A-Z2-7]+$"), _randomness(found, BASE32)).otherwise(_randomness(found, BASE64))
        )
        return F.struct(match["start"].alias("start"), match["end"].alias("end"), F.floor(F.log2(F.length(found))).cast("int").alias("class"), surprise.alias("surprise"))

    return F.transform(_matches(text, LONG_STRING), test)


def discovery_bounds(tested: DataFrame, false_share: float = 0.01) -> dict[int, float]:
    """For each length class the least surprise at which a string counts as random.

    This is the Benjamini-Hochberg rule over all ``tested`` strings of all texts: of
    the strings beyond the bound, at most ``false_share`` are expected to be ordinary. Only
    counts by class and step are gathered, and one number per class comes to the driver.
    """
    strings = tested.select(F.explode("tested").alias("t")).select("t.class", F.floor(F.col("t.surprise") * STEPS).alias("step"))
    counts = strings.groupBy("class", "step").count()
    beyond = F.sum("count").over(Window.partitionBy("class").orderBy(F.desc("step")))
    everything = F.sum("count").over(Window.partitionBy("class"))
    kept = counts.withColumn("share", beyond / everything).where((F.col("step") > 0) & (F.exp(-F.col("step") / STEPS) <= false_share * F.col("share")))
    return {r["class"]: r["step"] / STEPS for r in kept.groupBy("class").agg(F.min("step").alias("step")).collect()}


def _with_untouched(known: Column, found: Column) -> Column:
    """``known`` spans together with those ``found`` that touch none of them, in order."""

    def merged(spans: Column) -> Column:
        is_known = lambda s: s["kind"] < KINDS.index("random")
        reached = _running(F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0)), F.greatest, 0)
        most = (1 << 31) - 1
        following = F.reverse(_running(F.reverse(F.transform(spans, lambda s: F.when(is_known(s), s["start"]).otherwise(most))), F.least, most))
        return _given(
            F.arrays_zip(reached.alias("reached"), following.alias("following")),
            lambda around: F.filter(spans, lambda s, k: is_known(s) | ((F.get(around, k)["reached"] <= s["start"]) & (F.get(around, k)["following"] >= s["end"]))),
        )

    return F.when(F.size(found) > 0, _given(F.array_sort(F.concat(known, found)), merged)).otherwise(known)


def scan(documents: DataFrame, false_share: float = 0.01, columns: list[str] | None = None, store: bool = False) -> DataFrame:
    """Add the secrets of every whole text to ``documents``, as ``known_spans`` and ``spans``.

    Both are ``array<struct<start, kind, end>>`` in order: places in code points, ends
    exclusive, and ``kind`` as a place in ``KINDS``. ``spans`` has the known forms and the
    random strings that touch none of them. A null text has no secrets. Columns of the
    documents with these names are replaced. The texts are read twice. With ``store`` they
    are read once, and what is found is stored in the shared work folder with the
    ``columns`` to return (default: all); that pays if the texts are not among these.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in columns or documents.columns if c not in ("known_spans", "spans", "tested")]
    scanned = documents.select(*kept, known_spans(text).alias("known_spans"), tested_strings(text).alias("tested"))
    if store:
        scanned = materialize(scanned, "secrets")
    bounds = discovery_bounds(scanned, false_share)
    if not bounds:
        return scanned.withColumn("spans", F.col("known_spans")).drop("tested")
    bound = F.create_map(*(F.lit(x) for pair in bounds.items() for x in pair))
    surprising = F.filter("tested", lambda t: t["surprise"] >= F.coalesce(F.try_element_at(bound, t["class"]), F.lit(math.inf)))
    found = F.transform(surprising, lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), t["end"].alias("end")))
    return scanned.withColumn("spans", _with_untouched(F.col("known_spans"), found)).drop("tested")


#: Characters that a text is cut into before pieces are taken out, since a place in a text is found by counting from its start.
PIECE = 1024


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; spans, in order, that overlap get one mark."""

    def piece(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / PIECE).cast("int")
        around = F.array_join(F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1), "")
        return F.substring(around, start - first * PIECE + 1, end - start)

    def cleaned(pieces: Column) -> Column:
        ends = _running(F.transform(spans, lambda s: s["end"]), F.greatest, 0)
        # The text from the end of one secret to the start of the next, and from the last one to the end of the text.
        starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
        gaps = F.zip_with(F.concat(F.array(F.lit(0)), ends), starts, lambda a, b: F.struct(a.alias("from"), b.alias("to")))
        open_gaps = F.filter(gaps, lambda g, k: (g["from"] <= g["to"]))
        return F.array_join(F.transform(open_gaps, lambda g: piece(pieces, g["from"], g["to"])), mark)

    return F.when(F.size(spans) > 0, _given(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), cleaned)).otherwise(text)


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each of ``documents``: counts by known form, a digest of those, and all spans as text."""
    name = F.array(*(F.lit(k) for k in KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")

    found = scan(read_table(spark, data_dir, "documents"), columns=["doc_id"], store=True)

    def counted(kind: str) -> Column:
        return F.size(F.filter("known_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(counted(kind) for kind, *_ in FORMS), F.sha2(listed("known_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
