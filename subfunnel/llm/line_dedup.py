"""Removal of passages of several lines that repeat anywhere in a corpus, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.llm.expressions import let

LONG_LINE_WORDS = 50
PASSAGE_WORDS = 10
BOUNDARY_ODDS = 2
_LENGTH_RANGE = 1 << 31


def _line_facts(text: Column) -> Column:
    """Per line its hash and word count (blanks plus one)."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.struct(
        F.xxhash64(line).alias("hash"),
        (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("words")))


def _chunk_codes(facts: Column) -> Column:
    """Chunks of lines as codes ``first line * 2^31 + number of lines``, in order and without gaps.

    A chunk starts where a rolling hash over the last two lines says so and did not one line before, hence at the same
    lines of a passage wherever it stands, and holds two lines at least.  A text's last line starts none.  A line of at
    least 50 words is a chunk of its own.
    """
    def is_long(i: Column) -> Column:
        return F.coalesce(F.get(facts, i)["words"] >= LONG_LINE_WORDS, F.lit(False))

    def says_so(i: Column) -> Column:
        return F.pmod(F.xxhash64(F.get(facts, i - 2)["hash"], F.get(facts, i - 1)["hash"]), F.lit(BOUNDARY_ODDS)) == 0

    def starts_chunk(i: Column) -> Column:
        return (i == 0) | is_long(i) | is_long(i - 1) | (says_so(i) & ~says_so(i - 1) & (i > 1) & (i < F.size(facts) - 1))

    starts = F.filter(F.sequence(F.lit(0), F.size(facts) - 1), starts_chunk)
    return let(starts, lambda s: F.transform(s, lambda start, k: start.cast("bigint") * _LENGTH_RANGE
                                              + F.coalesce(F.get(s, k + 1), F.size(facts)) - start))


def _run_codes(facts: Column) -> Column:
    """Codes of the shortest runs of lines that reach 50 words, from every line onwards and from every line backwards.

    A passage of 50 words holds the first kind from its first line and the second kind from its last, wherever it stands,
    so such runs cover all of it.  Every line counts as a word at least, hence no run has over 50 lines.
    """
    def line_count(lines: Column) -> Column:
        start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
        run = F.aggregate(lines, start, lambda run, line: F.when(run["words"] >= LONG_LINE_WORDS, run).otherwise(
            F.struct((run["lines"] + 1).alias("lines"), (run["words"] + line["words"]).alias("words"))))
        return let(run, lambda r: F.when(r["words"] >= LONG_LINE_WORDS, r["lines"]))

    def onwards(i: Column) -> Column:
        return let(line_count(F.slice(facts, i + 1, LONG_LINE_WORDS)), lambda n: i.cast("bigint") * _LENGTH_RANGE + n)

    def backwards(i: Column) -> Column:
        first = F.greatest(i - (LONG_LINE_WORDS - 1), F.lit(0))
        return let(line_count(F.reverse(F.slice(facts, first + 1, i - first + 1))), lambda n: (i - n + 1).cast("bigint") * _LENGTH_RANGE + n)

    lines = F.sequence(F.lit(0), F.size(facts) - 1)
    return F.array_compact(F.array_union(F.transform(lines, onwards), F.transform(lines, backwards)))


def _first_line(code: Column) -> Column:
    return F.shiftright(code, 31).cast("int")


def _line_count(code: Column) -> Column:
    return code.bitwiseAND(F.lit(_LENGTH_RANGE - 1)).cast("int")


def _removable_passages(text: Column) -> Column:
    """Code and hash of each passage that may be removed: several lines with 10 words or more in all, or one long line."""
    def passage(facts: Column, code: Column) -> Column:
        lines = F.slice(facts, _first_line(code) + 1, _line_count(code))
        words = F.aggregate(lines, F.lit(0), lambda total, line: total + line["words"])
        return F.struct(code.alias("code"), F.xxhash64(F.transform(lines, lambda line: line["hash"])).alias("key"), words.alias("words"))

    passages = let(_line_facts(text), lambda facts: F.transform(
        F.array_union(_chunk_codes(facts), _run_codes(facts)), lambda code: passage(facts, code)))
    return F.filter(passages, lambda c: ((_line_count(c["code"]) > 1) & (c["words"] >= PASSAGE_WORDS)) | (c["words"] >= LONG_LINE_WORDS))


def _joined_lines(lines: Column, code: Column) -> Column:
    return F.array_join(F.slice(lines, _first_line(code) + 1, _line_count(code)), "\n")


def repeated_passages(texts: DataFrame) -> DataFrame:
    """``(doc_id, version, codes)``: the passages of each text that also stand elsewhere, earlier.

    ``texts(doc_id, text, version)`` has no NULL; ``version`` tells texts with one id apart.  Hashes only nominate
    passages.  Nominated ones are then matched by their very bytes, and the first occurrence (in the document with the
    least id, nearest its start) is left out of the result, with what overlaps it.
    """
    document = ["doc_id", "version"]
    passages = texts.select(*document, F.inline(_removable_passages(F.col("text"))))
    repeated = passages.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("key")
    nominated = passages.join(repeated, "key").groupBy(*document).agg(F.collect_set("code").alias("codes"))
    found = texts.join(nominated, document).select(*document, F.inline(let(F.split("text", "\n", -1), lambda lines: F.transform(
        "codes", lambda code: F.struct(code.alias("code"), _joined_lines(lines, code).alias("passage"))))))
    first = found.groupBy("passage").agg(F.min(F.struct(*document, "code")).alias("first"))
    elsewhere = F.struct(*document) != F.struct("first.doc_id", "first.version")
    after = _first_line(F.col("code")) >= _first_line(F.col("first.code")) + _line_count(F.col("first.code"))
    return found.join(first, "passage").where(elsewhere | after).groupBy(*document).agg(F.collect_set("code").alias("codes"))


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text and ``removed_lines``, the number of lines cut.

    Every passage of whole lines with 50 words or more is found, and of shorter ones (10 words or more) those that are
    content-defined chunks of several lines.  Words are counted as blanks plus one for each line.  A passage's first
    occurrence in the corpus stays, every later one goes, inside one document too.  All rows stay: a text that only
    repeats others becomes empty.  Rows with a NULL id or text are passed on unchanged and support no removal; rows that
    repeat an id and its text count as one document.  A column named ``removed_lines`` in the input is replaced.
    """
    text, cut = F.col(text_column), F.col("_cuts")
    complete = F.col(id_column).isNotNull() & text.isNotNull()
    # Both joins shuffle the same rows by the same keys, so that Spark can do it once.
    named = docs.where(complete).withColumn("_version", F.xxhash64(text))
    cuts = repeated_passages(named.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.col("_version").alias("version"))).select(
        F.col("doc_id").alias("_cut_id"), F.col("version").alias("_cut_version"), F.col("codes").alias("_cuts"))
    cut_lines = F.flatten(F.transform(cut, lambda code: F.sequence(_first_line(code), _first_line(code) + _line_count(code) - 1)))
    kept = let(F.split(text, "\n", -1), lambda lines: let(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut_lines), lambda left: F.struct(
            F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n").alias("text"), (F.size(lines) - F.size(left)).alias("removed"))))
    columns = [c for c in docs.columns if c != "removed_lines"]
    shortened = named.join(cuts, (F.col(id_column) == F.col("_cut_id")) & (F.col("_version") == F.col("_cut_version")), "left").withColumn(
        "_kept", F.when(cut.isNotNull(), kept)).withColumns({
            text_column: F.coalesce("_kept.text", text), "removed_lines": F.coalesce("_kept.removed", F.lit(0))})
    return shortened.select(*columns, "removed_lines").unionByName(docs.where(~complete).withColumn("removed_lines", F.lit(0)).select(*columns, "removed_lines"))
