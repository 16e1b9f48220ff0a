"""Incremental secret scan over every version of every file.

Texts are content-addressed: a blob is the SHA-256 of a text, and the same
text under many paths or in many versions is one blob.  A ledger holds one row
per (blob, rule, rule version) that was scanned, with what was found.  A scan
reads only the pairs the ledger lacks, then joins the findings back to every
path.  All of it is built-in SQL functions.

Defined cases: a null text is the empty blob; an empty table or ledger is
fine; repeated rows are scanned once and reported each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulus.llm.storage import stored

FINDINGS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets if ``group`` has ``least`` characters or more.

    Raise ``version`` with every change, so that old blobs are scanned again.
    ``cue`` is a cheap pattern that every text with a match contains.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1
    cue: str | None = None


PEM_HEADING = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
#: What may stand between two lines of a key: blanks, also escaped ones, and the quotes and signs of code and mail.
_BETWEEN = r"""(?:[\s"'+,>]|\\[nr])++"""
#: From the heading to the END line or, if the next such line isn't one of a key's end, over the lines of base64 text.
#: The last of them may be short, so a word right after a key without padding counts as its end.
#: Possessive throughout, so that long keys need no deep stack.
PEM_KEY = (PEM_HEADING + r"(?:(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
           rf"|(?:{_BETWEEN}(?:Proc-Type|DEK-Info): ?[A-Za-z0-9,-]++)*+(?:(?:{_BETWEEN}[A-Za-z0-9/+]{{16,}}+)++(?:=++|{_BETWEEN}[A-Za-z0-9/+]++=*+)?+)?+)")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, group=2,
         cue=r"(?i)(?:passw|secret|token|api_?key)[a-z]*[\"']?\x20*[:=]"),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("pem", PEM_KEY, 0, version=2, cue=PEM_HEADING),
)


def blob_id(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def cut_at_matches(text: Column, rule: Rule) -> Column:
    """Lengths of the pieces that a rule's matches cut a text into.

    Each piece has the characters before its match (``gap``), of the match
    (``size``) and of the part that is judged; the last has no match.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), judged.alias("judged"))
    lengths = F.transform(pieces, lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("size"), F.length(p["judged"]).alias("judged")))
    nothing = F.array(F.lit(None).cast("struct<gap:int,size:int,judged:int>"))
    return F.when(text.rlike(rule.cue or rule.pattern), lengths).otherwise(nothing)


def scan_blobs(blobs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan (blob, text, todo) rows, ``todo`` naming the kinds to look for: new ledger rows.

    Matches become rows of their own, whose offsets are running sums, so the
    work stays in proportion to a text however many matches it has.
    """
    cut = [F.when(F.array_contains("todo", r.kind), F.struct(
        F.lit(i).alias("rank"), F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version"), F.lit(r.least).alias("least"),
        cut_at_matches(F.col("text"), r).alias("pieces"))) for i, r in enumerate(rules)]
    by_rule = blobs.select("blob", F.inline(F.array_compact(F.array(*cut))))
    pieces = by_rule.select("blob", "rank", "rule", "version", "least", F.posexplode("pieces").alias("place", "piece"))
    so_far = Window.partitionBy("blob", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = pieces.withColumn("end", F.sum(F.col("piece.gap").cast("long") + F.col("piece.size")).over(so_far))
    finding = F.struct((F.col("end") - F.col("piece.size")).alias("start"), "rank", F.col("rule").alias("kind"), "end")
    found = F.collect_list(F.when(F.col("piece.judged") >= F.col("least"), finding))
    return placed.groupBy("blob", "rank", "rule", "version").agg(F.sort_array(found).cast(FINDINGS).alias("findings")).drop("rank")


def unseen_blobs(versions: DataFrame, ledger: DataFrame | None, rules: Sequence[Rule]) -> DataFrame:
    """One row per distinct text that some rule version has not scanned: blob, text, todo."""
    current = [F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version")) for r in rules]
    texts = versions.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is None:
        return texts.withColumn("todo", F.array(*(F.lit(r.kind) for r in rules)))
    seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("rule", "version")).alias("seen"))
    todo = F.transform(F.array_except(F.array(*current), F.coalesce("seen", F.array().cast("array<struct<rule:string,version:int>>"))), lambda r: r["rule"])
    return texts.join(seen, "blob", "left").select("blob", "text", todo.alias("todo")).where(F.size("todo") > 0)


def scan_versions(documents: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES, *,
                  text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Scan what the ledger lacks.

    ``documents`` has one row per path and version, in any columns.  Returns
    the new ledger rows (blob, rule, version, findings), to be appended to the
    stored ledger, and the documents' rows with their ``blob``.
    """
    versions = documents.select(blob_id(F.col(text_column)).alias("blob"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return scan_blobs(unseen_blobs(versions, ledger, rules), rules), documents.withColumn("blob", blob_id(F.col(text_column)))


def findings_by_path(documents: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Join the ledger's findings under the current rule versions to every row of ``documents`` (with ``blob``).

    A finding's ``covered`` is how far the findings before it reach.
    """
    current = F.array(*(F.struct(F.lit(r.kind).alias("rule"), F.lit(r.version).alias("version")) for r in rules))
    each = ledger.where(F.array_contains(current, F.struct("rule", "version"))).select("blob", F.inline("findings"))
    before = Window.partitionBy("blob").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    each = each.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0)))
    found = each.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end", "covered"))).alias("findings"))
    found = stored(found, "findings")  # a plain table, so that a blob under very many paths is joined in several tasks
    return documents.join(found, "blob", "left").withColumn("findings", F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)))


def masked(text: Column, findings: Column, mask: str = "<secret>") -> Column:
    """The text with every finding of ``findings_by_path`` replaced; findings that overlap are replaced as one."""
    apart = F.filter(findings, lambda f: f["start"] >= f["covered"])

    def between(wide: Column, start: Column, end: Column) -> Column:
        return F.decode(F.substring(wide, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")), "UTF-32")

    def join_pieces(wide: Column) -> Column:
        last = F.array_max(F.transform(findings, lambda f: f["end"]))
        kept = F.transform(apart, lambda f: between(wide, f["covered"], f["start"]))
        return F.array_join(F.concat(kept, F.array(between(wide, last, F.length(wide) / 4))), mask)

    # Four bytes a character, so that a piece is found without reading the text before it.
    wide = F.array(F.encode(F.make_valid_utf8(text), "UTF-32"))
    return F.when(F.size(findings) > 0, F.transform(wide, join_pieces)[0]).otherwise(text)
