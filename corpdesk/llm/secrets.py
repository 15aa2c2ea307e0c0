"""Secrets in every version of every file, each distinct content scanned once per rule version.

Contents are addressed by their SHA-256.  A ledger table remembers which content was scanned by
which version of the rules, and what was found; a run scans only pairs that the
ledger lacks and joins the findings back to every path that holds the content.  All
work is done by Spark's own text functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpdesk.session import work_dir

#: Marks put around matches; in the text itself they are first replaced by OTHER, which no rule matches either.
START, VALUE, END, OTHER = "\x01", "\x02", "\x03", "\x04"
#: ``covered`` is where the spans before this one end, 0 if there are none.
SPANS = "array<struct<start: int, kind_order: int, kind: string, end: int, covered: int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a lead-in and a value pattern, and the length from which the value counts.

    Matches are leftmost and do not overlap; those with a shorter value are dropped afterwards.
    """

    kind: str
    lead: str
    value: str
    least: int


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 12),
    # A run of fixed characters: asking for the length at once finds the same spans as dropping short ones.
    Rule("access", "", "AKIA[A-Z0-9]{14,}", 18),
    Rule("hex", "", "[0-9a-f]{16,}", 16),
)
RULES_VERSION = "1"


def marked_parts(text: Column, rule: Rule) -> Column:
    """The text cut before each match, with marks after the match's lead-in and after its value."""
    return F.split(F.regexp_replace(text, F.lit(f"({rule.lead})({rule.value})"), F.lit(f"{START}$1{VALUE}$2{END}")), START)


def measured_parts(text: Column, rule: Rule, order: int) -> Column:
    """Lengths of the text's parts: the one before all matches, and each match with what follows it."""

    def measure(part: Column, at: Column) -> Column:
        lead = F.length(F.substring_index(part, VALUE, 1))
        value = F.length(F.substring_index(part, END, 1)) - lead - 1
        return F.struct(F.lit(order).alias("kind_order"), at.alias("part"), (F.length(part) - F.when(at > 0, 2).otherwise(0)).alias("length"),
                        F.when((at > 0) & (value >= rule.least), lead + value).alias("size"))

    return F.transform(marked_parts(text, rule), measure)


def with_secrets(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, spans) of distinct contents (blob, content): the places of all rules by start and then by the rules' order.

    Places follow from running sums over the lengths of the parts, so the work grows with the text and not with
    the square of its matches.
    """
    clean = contents.select("blob", F.translate("content", START + VALUE + END, OTHER * 3).alias("clean"))
    parts = F.flatten(F.array(*[measured_parts(F.col("clean"), rule, i) for i, rule in enumerate(rules)]))
    rows = clean.select("blob", F.explode(parts).alias("p")).select("blob", "p.*").repartition("blob")
    earlier = Window.partitionBy("blob", "kind_order").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("int")).withColumn("end", F.col("start") + F.col("size"))
    before = Window.partitionBy("blob").orderBy("start", "kind_order", "part").rowsBetween(Window.unboundedPreceding, -1)
    told = placed.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
    kind = F.element_at(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("kind_order") + 1).alias("kind")
    span = F.when(F.col("size").isNotNull(), F.struct("start", "kind_order", kind, "end", "covered"))
    return told.groupBy("blob").agg(F.array_sort(F.collect_list(span)).cast(SPANS).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]", block: int = 1_024) -> Column:
    """The text with every span replaced by ``mark``; spans that overlap or adjoin are replaced as one.

    The text is cut into blocks once, and each stretch between spans is taken from the few blocks that it touches.
    """

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / block).cast("int")
        touched = F.slice(blocks, first + 1, F.floor(end / block).cast("int") - first + 1)
        return F.substring(F.array_join(touched, ""), start - first * block + 1, end - start)

    def joined(blocks: Column) -> Column:
        opening = F.filter(spans, lambda s: (s["start"] > s["covered"]) | (s["covered"] == 0))
        kept = F.transform(opening, lambda s: between(blocks, s["covered"], s["start"]))
        rest = between(blocks, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
        return F.array_join(F.concat(kept, F.array(rest)), mark)

    return F.transform(F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))), joined)[0]


def scan_versions(versions: DataFrame, ledger: str | None = None, text: str = "text", rules: tuple[Rule, ...] = RULES,
                  rules_version: str = RULES_VERSION, blob: str = "blob", spans: str = "spans") -> DataFrame:
    """Every row of ``versions`` with the address of its content and the places of its secrets.

    ``ledger`` is a folder of written ledger entries in shared storage; without one, the run
    starts a ledger of its own.  New entries are appended to it: one per distinct content not yet
    scanned by ``rules_version``, whether or not it holds secrets.  A null text counts as
    empty, repeated rows are kept, and an empty table gives no rows.  Columns already called
    ``blob`` or ``spans`` are replaced.
    """
    spark = versions.sparkSession
    ledger = ledger or work_dir(spark, "secret-ledger")
    schema = f"blob binary, rules string, spans {SPANS}"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    content = F.coalesce(F.col(text), F.lit(""))
    address = F.unhex(F.sha2(content.cast("binary"), 256))
    scanned = spark.read.schema(schema).parquet(ledger).where(F.col("rules") == rules_version).select("blob")
    # One row stands for each new content; only addresses are shuffled to choose it.  Repeated rows are equal and
    # meet in one partition, where all but one go before the scan.
    row = F.xxhash64(*[c for c, kind in versions.dtypes if c != text and "map<" not in kind], F.lit(0))
    contents = versions.select(address.alias("blob"), row.alias("row"), content.alias("content"))
    unseen = contents.groupBy("blob").agg(F.min("row").alias("row")).join(scanned, "blob", "left_anti")
    chosen = contents.join(unseen, ["blob", "row"], "left_semi").dropDuplicates(["blob", "row"])
    with_secrets(chosen.select("blob", "content"), rules).select("blob", F.lit(rules_version).alias("rules"), "spans").write.mode("append").parquet(ledger)
    found = spark.read.schema(schema).parquet(ledger).where((F.col("rules") == rules_version) & (F.size("spans") > 0))
    found = found.select(F.col("blob").alias("_found"), F.col("spans").alias("_places")).dropDuplicates(["_found"])
    joined = versions.withColumn(blob, address).join(found, F.col(blob) == F.col("_found"), "left")
    return joined.withColumn(spans, F.coalesce("_places", F.array().cast(SPANS))).drop("_found", "_places")
