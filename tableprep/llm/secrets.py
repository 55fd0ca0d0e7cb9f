"""Secret scans over versioned texts, kept up to date by a ledger of what has been scanned.

Every version of a text is addressed by its content, as a blob. The ledger holds the blobs and rules
scanned so far and what was found, so a run scans only pairs of blob and rule version that are new,
however many paths or versions share the blob. Findings are joined back to all of them.

Everything here is DataFrame functions. Positions come from splitting a text at the matches: the
lengths of the pieces and of the matches add up to where each match begins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.session import new_run_dir
from tableprep.sources.tables import path_exists

#: What may stand between the lines of a key: white space, also as an escape, and quotes or comment signs.
BETWEEN = r"""(?:[\s"'#>*|,+]|\\[nrt])"""
#: A private key from its first line to its last. Where the last line is missing, it ends with its base64 lines.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-{5,}END [A-Z ]{0,20}PRIVATE KEY-----"
               rf"|(?:{BETWEEN}*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{{16,}}+))*+(?:{BETWEEN}*?(?:[\r\n]|\\n){BETWEEN}*+[A-Za-z0-9+/]++=*+(?=\s*?(?:[\r\n]|\\n|$)|[\"']))?)")

#: Kind of secret: (version, pattern, group whose length counts, its least length). Patterns match as
#: far as they can first, and too short matches are dropped afterwards.
RULES = {
    "assign": (1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (1, r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (1, r"[0-9a-f]{32,}", 0, 32),
    "private_key": (2, PRIVATE_KEY, 0, 1),
    "web_token": (1, r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 0, 1),
    "code_host_token": (1, r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
}
LEDGER = "blob string, scanned array<string>, rule string, start long, end long"


def rule_key(kind: str) -> str:
    """The rule and its version, as the ledger names what was scanned and what was found."""
    return f"{kind}-v{RULES[kind][0]}"


def matches(text: Column, kind: str) -> Column:
    """The lengths of the pieces between matches, of the matches, and of what must be long enough."""
    _, pattern, group, _ = RULES[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    zipped = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.transform(found, F.length).alias("match"),
                          F.transform(value, F.length).alias("value"))
    return F.when(text.rlike(pattern), F.struct(F.lit(rule_key(kind)).alias("rule"), zipped.alias("parts")))


def addressed(versions: DataFrame, text: str = "text") -> DataFrame:
    """Add ``blob``, the SHA-256 of the text in UTF-8 (null: empty)."""
    return versions.withColumn("blob", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """Ledger rows for (``blob``, ``text``, ``todo``: keys of the rules to apply): one that names the
    rules, and one for each finding."""
    hits = [F.when(F.array_contains("todo", rule_key(kind)), matches(F.col("text"), kind)) for kind in RULES]
    done = F.struct(F.lit(None).cast("string").alias("rule"), F.array(F.struct(*(F.lit(0).alias(c) for c in ("gap", "match", "value")))).alias("parts"))
    rows = blobs.select("blob", "todo", F.explode(F.filter(F.array(done, *hits), lambda x: x.isNotNull())).alias("hit"))
    parts = rows.select("blob", F.when(F.col("hit.rule").isNull(), F.col("todo")).alias("scanned"), "hit.rule", F.posexplode("hit.parts").alias("nth", "part"))
    in_text = Window.partitionBy("blob", "rule").orderBy("nth")
    end = F.sum(F.col("part.gap") + F.coalesce("part.match", F.lit(0))).over(in_text)
    least = F.coalesce(*(F.when(F.col("rule") == rule_key(kind), RULES[kind][3]) for kind in RULES))
    return (parts.withColumn("end", end.cast("long")).where(F.col("rule").isNull() | (F.col("part.value") >= least))
            .select("blob", "scanned", "rule", (F.col("end") - F.col("part.match")).alias("start"), "end"))


def scan_versions(versions: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Scan what the ledger lacks, add it there, and return the findings of all blobs it knows.

    ``ledger`` is a folder that all executors share. Each run adds one folder of Parquet to it, and a
    run that stopped early leaves nothing that counts. The result has one row per blob with a finding:
    ``blob`` (SHA-256 of the text) and ``spans``, an array of (start, rank, end, kind, before) by start
    and then by the order of ``RULES``. Positions count code points from 0 and ends are exclusive;
    ``before`` is the furthest end of the spans in front. Null texts are empty texts, repeated texts
    are scanned once, and an empty table adds nothing. What earlier versions of a rule or removed rules
    found stays in the ledger, but is not returned.
    """
    spark = versions.sparkSession
    blobs = addressed(versions.select(F.col(text).alias("text"))).dropDuplicates(["blob"])
    rules = F.array(*(F.lit(rule_key(kind)) for kind in RULES))
    if path_exists(spark, ledger):
        seen = (spark.read.schema(LEDGER).parquet(f"{ledger}/run-*").where("scanned is not null")
                .select("blob", F.explode("scanned").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen")))
        todo = F.array_except(rules, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left").withColumn("todo", todo).where(F.size("todo") > 0)
    else:
        blobs = blobs.withColumn("todo", rules)
    scan_blobs(blobs).write.parquet(f"{ledger}/run-{uuid.uuid4().hex}")
    rank = F.coalesce(*(F.when(F.col("rule") == rule_key(kind), i) for i, kind in enumerate(RULES)))
    found = spark.read.schema(LEDGER).parquet(f"{ledger}/run-*").where(F.col("rule").isin([rule_key(kind) for kind in RULES]))
    kind = F.element_at(F.array(*map(F.lit, RULES)), rank + 1).alias("kind")
    found = found.select("blob", "start", rank.alias("rank"), kind, "end").distinct()  # runs at the same time may find a secret twice
    before = F.max("end").over(Window.partitionBy("blob").orderBy("start", "rank", "end").rowsBetween(Window.unboundedPreceding, -1))
    spans = F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "before")))
    return found.withColumn("before", F.coalesce(before, F.lit(0))).groupBy("blob").agg(spans.alias("spans"))


def find_secrets(docs: DataFrame, ledger: str | None = None, text: str = "text") -> DataFrame:
    """Add ``spans`` (see ``scan_versions``; null without a finding) to every row of ``docs``.

    Without ``ledger``, the run starts one of its own. A column named ``spans`` or ``blob`` is replaced.
    """
    ledger = ledger or f"{new_run_dir(docs.sparkSession, 'secret-scan')}/ledger"
    found = scan_versions(docs, ledger, text)
    return addressed(docs.drop("spans"), text).join(found, "blob", "left").drop("blob")


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of each stretch of text that ``spans`` covers, and drop ``spans``."""
    t = F.col(text)
    pieces = F.transform("spans", lambda s: F.when(s.start >= s.before, F.concat(
        F.substring(t, (s.before + 1).cast("int"), (s.start - s.before).cast("int")), F.lit(mask))).otherwise(F.lit("")))
    last = F.array_max(F.transform("spans", lambda s: s.end))
    clean = F.concat(F.array_join(pieces, ""), F.substring(t, (last + 1).cast("int"), F.length(t)))
    return docs.withColumn(text, F.when(F.col("spans").isNull(), t).otherwise(clean)).drop("spans")
