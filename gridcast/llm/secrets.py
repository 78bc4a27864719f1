"""Secret scan: credential patterns, and random-looking strings by sliding-window entropy."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LENGTH = 8
# Kinds in the order in which spans with equal starts are listed, and their patterns.  Runs of
# hex digits and candidate strings are matched from their first character only.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
    "entropy": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}",
}
KINDS = tuple(PATTERNS)

# Candidates that look random but are known to be harmless.
ALLOWED = (
    r"^[^0-9]*$",  # no digit: words
    r"^[^A-Za-z]*$",  # no letter: numbers and rules
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^(?!.*([0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]|[A-Z]{2}[a-z]|[+]))",  # paths and slugs: words and numbers apart
    r"EXAMPLE",  # documentation keys
)

WINDOW = 24
# Character classes: alphabet, and the bits that the best window must reach.  Hex digits count in
# either case, and windows of them alone belong to the hex class, whatever stands around them.
HEX_CLASS = ("0123456789abcdef", 3.1)
HEX_RUN = rf"[0-9A-Fa-f]{{{WINDOW},}}"
BASE64_CLASS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.9)


def character_codes(text: Column, alphabet: str) -> Column:
    """Each character's place in ``alphabet``, from 1; 0 for all others."""
    characters = F.slice(F.split(text, ""), 1, F.length(text))
    return F.transform(characters, lambda c: F.instr(F.lit(alphabet), c))


def window_entropy(codes: Column, classes: int, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, over all ``window`` neighbouring ``codes`` (0 to ``classes``).

    One pass: the state holds each code's count in the window and the sum of
    c*log2(c) over the counts; a step changes only the count of the code
    that enters and of the one that leaves.  Fewer codes than ``window``
    give minus infinity.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    leaving = F.concat(F.array_repeat(F.lit(-1), window), codes)
    # ``leaving`` is the longer one: its last codes never leave a window.
    moves = F.zip_with(codes, F.slice(leaving, 1, F.size(codes)), lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")))
    start = F.struct(
        F.array_repeat(F.lit(0), classes + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(math.inf).alias("least"), F.lit(1).alias("seen")
    )

    def step(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"], move["leaves"]
        more = F.get(state["counts"], enters)
        fewer = F.get(state["counts"], leaves)
        change = F.get(weight, more + 1) - F.get(weight, more)
        change = change - F.when(leaves >= 0, F.get(weight, fewer) - F.get(weight, fewer - 1)).otherwise(0.0)
        total = F.when(enters == leaves, state["total"]).otherwise(state["total"] + change)
        counts = F.transform(state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
        least = F.when(state["seen"] >= window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"), (state["seen"] + 1).alias("seen"))

    return F.aggregate(moves, start, step, lambda s: F.lit(math.log2(window)) - s["least"] / window)


def looks_random(text: Column) -> Column:
    """Whether a window of ``text`` has the entropy of random characters of its class."""
    runs = F.regexp_extract_all(text, F.lit(HEX_RUN), F.lit(0))
    random_hex = F.exists(
        runs,
        lambda run: run.rlike("[0-9]") & run.rlike("[A-Fa-f]") & (window_entropy(character_codes(F.lower(run), HEX_CLASS[0]), len(HEX_CLASS[0])) >= HEX_CLASS[1]),
    )
    return random_hex | (window_entropy(character_codes(text, BASE64_CLASS[0]), len(BASE64_CLASS[0])) >= BASE64_CLASS[1])


def _matches(text: Column, kind: str) -> Column:
    """An array with each match of the kind's pattern and the length of the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    return F.when(
        F.size(found) > 0,
        F.zip_with(
            F.slice(F.split(text, PATTERNS[kind], -1), 1, F.size(found)),
            found,
            lambda gap, match: F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), match.alias("match")),
        ),
    ).otherwise(F.array().cast("array<struct<kind:string,gap:int,match:string>>"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every secret of every document, one row per row of ``docs``.

    Returns ``doc_id`` and ``secrets``, an array of ``(start, rank, kind,
    end)`` in order of start and kind; positions count code points, ``end``
    is exclusive.  Kinds:

    * ``assign``: a credential name, ``:`` or ``=``, and a value of 8 or more characters;
    * ``access``: an access key id; ``hex``: 32 or more hex digits;
    * ``entropy``: a string of 24 or more key characters with a window whose
      entropy is that of random characters of its class (hex digits in
      either case, or base64), unless ``ALLOWED`` lists it or one of the patterns above
      already covers part of it.

    A NULL or empty text has no secrets.  Rows that repeat an id stay apart.
    Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text")
    ).select("row", "doc_id", F.posexplode_outer(F.concat(*[_matches(F.col("text"), k) for k in KINDS])).alias("place", "m")).select(
        "row", "doc_id", "place", F.col("m.kind").alias("kind"), F.col("m.gap").alias("gap"), F.col("m.match").alias("match")
    )
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | F.col("match").rlike(pattern)
    real = (
        F.when(F.col("kind") == "assign", F.length(F.regexp_extract("match", ASSIGN, 2)) >= ASSIGN_LENGTH)
        .when(F.col("kind") == "entropy", F.when(allowed, False).otherwise(looks_random(F.col("match"))))
        .otherwise(F.col("kind").isNotNull())
    )
    in_text = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    length = F.length("match")
    spans = (
        found.select("row", "doc_id", "kind", "place", "gap", length.alias("length"), real.alias("real"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_text))
        .select("row", "doc_id", "kind", rank.alias("rank"), (F.col("end") - F.col("length")).alias("start"), "end", "real")
    )
    pattern_end = F.when(F.col("real") & (F.col("kind") != "entropy"), F.col("end"))
    pattern_start = F.when(F.col("real") & (F.col("kind") != "entropy"), F.col("start"))
    upto = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, 0)
    onward = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, 0)
    covered = (F.coalesce(F.max(pattern_end).over(upto), F.lit(0)) > F.col("start")) | (
        F.coalesce(F.min(pattern_start).over(onward), F.col("end")) < F.col("end")
    )
    listed = F.col("real") & ((F.col("kind") != "entropy") | ~F.col("covered"))
    span = F.struct("start", "rank", "kind", "end")
    return (
        spans.withColumn("covered", covered)
        .groupBy("row", "doc_id")
        .agg(F.array_sort(F.collect_list(F.when(listed, span))).alias("secrets"))
        .select("doc_id", "secrets")
    )


def span_text(secrets: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
