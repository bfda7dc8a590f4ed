"""Dropping lines that many documents share, also when parts of them vary.

Lines are parsed as log messages are, by a tree of fixed depth: the number of tokens
comes first, then the leading tokens, where a token with a digit counts as a variable
field.  What follows the leading tokens is compared in a fixed number of sections, or token
by token if it is shorter.  Two lines are variants of one template if at most a quarter of
these differ, so very short lines must be equal; a leaf may hold any number of templates
beside unrelated lines.  Variants meet by the hashes of the sections they agree in, so lines
are never compared in pairs.

Of lines that occur in many documents, themselves or as variants, one of each template
stays, in its first document (by id); variants of it in later documents are dropped, and so
are its own repeats there.  Variants are judged by lines that stay: a line is never dropped
for the sake of one that is dropped itself, so shared text stays in the corpus.  A long line
hardly recurs by chance: it is dropped from the second document on, but only if it is the
same in every character other than white space.  To tell whether documents are many, the
first few of each line and of each set of agreeing sections are enough, so no task ever
holds all lines of a leaf.

Results for unusual rows: NULL and empty texts stay as they are; blank lines stay; rows
with equal ids and texts are treated alike, and NULL ids come before others; an empty table
gives an empty one; all other columns are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medledger.llm.batches import free_name, text_slices, utf8_of

#: Leading tokens that choose a leaf.
DEPTH = 3
#: Sections of a line after its leading tokens; one in so many may differ in variants of one template.
SECTIONS = 8
ONE_DIFFERS_IN = 4
#: Documents in which a template must occur to be dropped.
LEAST_DOCUMENTS = 10
#: Bytes from which a line is long: copies of it are dropped from the second document on.
LONG_BYTES = 80

_FIELD = re.compile(rb"\S*[0-9]\S*")
_DIGITS = re.compile(rb"[0-9]")


def _number(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def parse(line: bytes) -> tuple[int, int, list[int], int | None]:
    """Leaf, masked line, sections and, if it is long, the line as it stands, as hashes."""
    plain = b" ".join(line.split())
    passage = _number(plain) if len(plain) >= LONG_BYTES else None
    if _DIGITS.search(line):
        line = _FIELD.sub(b"<*>", line)
    tokens = line.split()
    leaf = b" ".join([str(len(tokens)).encode(), *tokens[:DEPTH]])
    rest = tokens[DEPTH:]
    count = min(len(rest), SECTIONS)
    ends = [i * len(rest) // count for i in range(count + 1)] if count >= ONE_DIFFERS_IN else []
    sections = [xxhash.xxh32_intdigest(b" ".join(rest[a:b])) - (1 << 31) for a, b in pairwise(ends)]
    return _number(leaf), _number(b" ".join(tokens)), sections, passage


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct lines of every document, short ones as masked, with their line numbers."""
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.int32())]
    for batch in batches:
        for part in text_slices(batch, "text"):
            owners, found = [], []
            for row, text in enumerate(utf8_of(part, "text")):
                own: dict[tuple, tuple] = {}
                for number, line in enumerate(text.split(b"\n")):
                    if line and not line.isspace():
                        leaf, masked, sections, passage = parse(line)
                        own.setdefault((masked, passage), (leaf, masked, sections, passage, []))[4].append(number)
                owners += [row] * len(own)
                found += own.values()
            columns = zip(*found, strict=True) if found else [()] * 5
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            rows = pa.array(owners, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(rows), part.column("version").take(rows), *arrays],
                ["id", "version", "leaf", "line", "sections", "passage", "numbers"],
            )


def _agreements() -> Column:
    """One hash for each choice of sections that may agree; variants share at least one."""
    found = F.lit(None)
    for count in range(ONE_DIFFERS_IN, SECTIONS + 1):
        chosen = enumerate(combinations(range(count), count - count // ONE_DIFFERS_IN))
        hashes = (F.xxhash64(F.lit(n), "leaf", *(F.col("sections")[i] for i in c)) for n, c in chosen)
        found = F.when(F.size("sections") == count, F.array(*hashes)).otherwise(found)
    return found


def _first_documents(rows: DataFrame, key: str, number: int) -> DataFrame:
    """The rows of the ``number`` smallest documents of every key."""
    place = F.dense_rank().over(Window.partitionBy(key).orderBy("id", "version"))
    return rows.withColumn("place", place).where(F.col("place") <= number).drop("place")


def _templates(lines: DataFrame, least_documents: int) -> DataFrame:
    """Masked lines that occur in enough documents, themselves or as variants: ``line, first``.

    ``first`` is the document in which the line stays, NULL if a variant stays in its place.
    """
    document = F.struct("id", "version").alias("document")
    leaves = lines.groupBy("leaf").count().where(F.col("count") >= least_documents).select("leaf")
    common = lines.select("id", "version", "leaf", "line", "sections").join(leaves, "leaf", "left_semi")
    own = _first_documents(common, "line", least_documents).checkpoint()
    keyed = own.select("id", "version", "line", F.explode(_agreements()).alias("agreement"))
    shared = (
        _first_documents(keyed, "agreement", least_documents)
        .groupBy("agreement")
        .agg(F.collect_set(document).alias("documents"))
        .where(F.size("documents") > 1)
    )
    variants = keyed.select("line", "agreement").distinct().join(shared, "agreement")
    recurring = (
        variants.select("line", F.explode("documents").alias("document"))
        .union(own.select("line", document))
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= least_documents)
        .select("line")
    )
    found = own.groupBy("line").agg(F.min(document).alias("first")).join(recurring, "line", "left_semi").checkpoint()
    members = keyed.select("line", "agreement").distinct().join(found, "line")
    return _without(found, _replaced(members)).select("line", F.when(~F.col("gone"), F.col("first")).alias("first"))


def _without(found: DataFrame, replaced: DataFrame) -> DataFrame:
    """``found`` with a flag ``gone`` for the lines in ``replaced``."""
    marks = replaced.select("line", F.lit(True).alias("gone"))
    return found.join(marks, "line", "left").withColumn("gone", F.coalesce("gone", F.lit(False)))


def _replaced(members: DataFrame) -> DataFrame:
    """Lines of which a variant stays that came in an earlier document.

    ``members`` has a row ``line, agreement, first`` for each set of agreeing sections.  In
    every pass, lines that are first in all their sets stay and replace later lines of these
    sets; the others wait.  A pass settles at least the first line of every run of variants,
    and as a rule a few passes settle all.
    """
    several = members.groupBy("agreement").agg(F.count("*").alias("n")).where("n > 1").select("agreement")
    open_ = members.join(several, "agreement", "left_semi").checkpoint()
    passes = []
    while not open_.isEmpty():
        lowest = open_.groupBy("agreement").agg(F.min("first").alias("lowest"))
        stays = (
            open_.join(lowest, "agreement")
            .groupBy("line")
            .agg(F.bool_and(F.col("first") == F.col("lowest")).alias("stays"))
        )
        judged = open_.join(stays, "line").checkpoint()
        kept = judged.where("stays").groupBy("agreement").agg(F.min("first").alias("kept"))
        gone = judged.where("NOT stays").join(kept, "agreement").where(F.col("kept") < F.col("first")).select("line").distinct().checkpoint()
        passes.append(gone)
        open_ = judged.where("NOT stays").join(gone, "line", "left_anti").select(*members.columns).checkpoint()
    return reduce(DataFrame.union, passes) if passes else members.select("line").limit(0)


def _later(lines: DataFrame, firsts: DataFrame, key: str) -> DataFrame:
    """Occurrences of the keys in ``firsts`` outside the document that keeps them, if one does."""
    found = lines.select("id", "version", key, "numbers").join(firsts, key)
    return found.where(~F.struct("id", "version").eqNullSafe(F.col("first"))).select("id", "version", "numbers")


def recurring_lines(documents: DataFrame, id_col: str, text_col: str, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Lines to drop: ``id, version`` (a hash of the text) and ``numbers``, an array of line numbers."""
    rows = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    lines = rows.mapInArrow(
        _lines,
        f"id {kind}, version bigint, leaf bigint, line bigint, sections array<int>, passage bigint, numbers array<int>",
    ).checkpoint()

    templates = _templates(lines, least_documents)
    passages = (
        lines.where("passage IS NOT NULL")
        .groupBy("passage")
        .agg(F.count("*").alias("documents"), F.min(F.struct("id", "version")).alias("first"))
        .where("documents > 1")
        .drop("documents")
    )
    return (
        _later(lines, templates, "line")
        .union(_later(lines, passages, "passage"))
        .groupBy("id", "version")
        .agg(F.array_distinct(F.flatten(F.collect_list("numbers"))).alias("numbers"))
    )


def drop_recurring_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
    count: str | None = None,
) -> DataFrame:
    """``documents`` without recurring lines; all rows stay.

    ``count`` names an extra last column for the number of lines dropped.
    """
    name = free_name(documents, "dropped_lines")
    dropped = recurring_lines(documents, id_col, text_col, least_documents).select(
        F.col("id").alias(f"{name}_id"), F.col("version").alias(f"{name}_version"), F.col("numbers").alias(name)
    )
    same = F.col(id_col).eqNullSafe(F.col(f"{name}_id")) & (F.xxhash64(text_col) == F.col(f"{name}_version"))
    joined = documents.join(dropped, same, "left")
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains(name, i)), "\n")
    text = F.when(F.col(name).isNull(), F.col(text_col)).otherwise(kept)
    extra = [F.coalesce(F.size(name), F.lit(0)).cast("long").alias(count)] if count else []
    return joined.select(*(text.alias(c) if c == text_col else F.col(c) for c in documents.columns), *extra)
