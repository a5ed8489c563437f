"""Removal of passages of several lines that many documents share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.session import run_dir

# A line ends at a line break or, in running prose, after a sentence or a clause.
LINE_ENDS = ("\n", ". ", ", ")
LINE_START = r"(?<=\n|[.,] )(?!\n)"  # the same as a pattern
CUT = "\uffff"  # a noncharacter, which hardly any text holds
NO_ID = (1 << 63) - 1


def line_chunks(documents: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the text in lines, which give it again when joined.

    Empty lines belong to the line before; a null text has none. Lines are cut at a mark set
    after their ends, or by a slower pattern if the text itself holds the mark.
    """
    marked = text
    for end in LINE_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + CUT))
    marked = F.replace(marked, F.lit(CUT + "\n"), F.lit("\n"))
    return documents.withColumn(name, F.when(text.contains(CUT), F.split(text, LINE_START))
                                .otherwise(F.split(marked, CUT)))


def _compared(lines: str) -> Column:
    """Lines as they are compared: without line breaks, and without spaces at their ends."""
    # Line breaks stand at the ends of lines only, and trimming spaces alone is fast.
    return F.transform(lines, lambda x: F.trim(F.replace(x, F.lit("\n"), F.lit(" "))))


def _words(line: Column, most: int) -> Column:
    """The number of words, ``most`` at most. Only unusual white space needs a pattern."""
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.least(F.lit(most), F.when(line == "", 0).when(
        line.contains("  ") | line.contains("\t"), F.size(F.split(line, r"\s+")))
        .otherwise(spaces + 1))


def _lengths(words: str, least_words: int) -> Column:
    """How many lines from each one on have ``least_words`` words together, at least two; null
    where the text ends before."""
    def length(own: Column, i: Column) -> Column:
        total, found = own, F
        for n in range(2, least_words + 1):
            total = total + F.get(words, i + (n - 1))
            found = found.when(total >= least_words, F.lit(n))
        return found

    return F.transform(words, length)


def _with_words(column: str) -> Column:
    """What ``column`` has for the lines with words; lines without words don't count."""
    return F.when(F.array_contains("words", 0), F.filter(
        column, lambda _, i: F.get("words", i) > 0)).otherwise(F.col(column))


def _boundaries(documents: DataFrame, key: dict[str, Column], text: Column, least_words: int
                ) -> DataFrame:
    """``id, content, boundary, start, stop``: what the chunks of a text have in common.

    A chunk begins at each line and ends as soon as it has enough words. A hash of two lines rolls
    over the text, and a chunk's boundary is where it is least in the chunk. So equal chunks
    have equal boundaries, wherever they stand, and neighbours mostly share one: those
    from the ``start``-th to the one before the ``stop``-th.
    """
    def rolled(line: Column, i: Column) -> Column:
        turned = F.shiftleft(line, 7).bitwiseOR(F.shiftrightunsigned(line, 57))
        return turned.bitwiseXOR(F.get("marks", i + 1))

    def least(lines: Column, i: Column) -> Column:
        # Named twice, ``rolled`` is computed once for each text and not for each line.
        return F.when(lines == 2, F.get("rolled", i)).otherwise(
            F.array_min(F.slice("rolled", i + 1, lines - 1)))

    def begins(least: Column, i: Column) -> Column:
        return F.when((i == 0) | (least != F.get("least", i - 1)), i)

    # Each step is a column of its own: Spark computes one that is used twice only once.
    return (line_chunks(documents.select(text.alias("text"), *[c.alias(n) for n, c in key.items()]),
                        F.col("text"), "lines")
            .withColumn("lines", _compared("lines"))
            # No line has enough words alone, so that a chunk has two lines with words.
            .select(*key, F.transform("lines", lambda x: _words(x, least_words - 1)).alias("words"),
                    F.transform("lines", lambda x: F.xxhash64(x)).alias("marks"))
            .select(*key, *[_with_words(c).alias(c) for c in ("words", "marks")])
            .select(*key, F.array_compact(_lengths("words", least_words)).alias("lengths"),
                    F.transform("marks", rolled).alias("rolled"))
            .select(*key, F.transform("lengths", least).alias("least"))
            .withColumn("starts", F.array_compact(F.transform("least", begins)))
            .select(*key, F.inline(F.transform("starts", lambda start, i: F.struct(
                F.get("least", start).alias("boundary"), start.alias("start"),
                F.coalesce(F.get("starts", i + 1), F.size("least")).alias("stop"))))))


def _repeated(boundaries: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The boundaries that occur more than once: only around them can chunks have an equal."""
    hashes = (boundaries.groupBy("boundary").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("boundary"))
    # Read from a file, the hashes are not dealt like the counts, so that Spark can split the rows
    # of a frequent boundary among tasks.
    return boundaries.join(stored(hashes, "repeated"), "boundary")


def _chunks(documents: DataFrame, key: dict[str, Column], text: Column, boundaries: DataFrame,
            least_words: int, hash_bits: int) -> DataFrame:
    """``id, content, start, stop, key, passage``: the chunks around ``boundaries`` with their lines
    as compared, and a hash of these.

    Also those from the same line that end before the next line's chunk does: the last
    lines of a shared passage may lie in no other.
    """
    def begun(i: Column) -> Column:
        least = F.get("lengths", i)
        most = F.coalesce(F.get("lengths", i + 1), F.size("lengths") - i)
        return F.transform(F.sequence(least, F.greatest(least, most)), lambda n: F.struct(
            F.get("place", i).alias("start"), (F.get("place", i + n - 1) + 1).alias("stop"),
            F.array_join(F.slice("lines", i + 1, n), "\n").alias("passage")))

    places = boundaries.groupBy(*key).agg(F.flatten(F.collect_list(
        F.sequence("start", F.col("stop") - 1))).alias("begin"))
    texts = documents.select(text.alias("text"), *[c.alias(n) for n, c in key.items()])
    return (line_chunks(texts.join(places, [*key]), F.col("text"), "lines")
            .withColumn("lines", _compared("lines"))
            .select(*key, "begin", "lines", F.sequence(F.lit(0), F.size("lines") - 1).alias("place"),
                    F.transform("lines", lambda x: _words(x, least_words - 1)).alias("words"))
            .select(*key, "begin", *[_with_words(c).alias(c) for c in ("lines", "place", "words")])
            .withColumn("lengths", _lengths("words", least_words))
            .select(*key, F.inline(F.flatten(F.transform("begin", begun))))
            .withColumn("key", F.shiftrightunsigned(F.xxhash64("passage"), 64 - hash_bits)))


def _equal(chunks: DataFrame, key: dict[str, Column],
           stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``id, content, start, stop, first``: the chunks whose lines documents with different ids
    have, byte for byte, with the ``first`` of these ids.

    Chunks with one hash nearly always have one text, and then the hash can stand for it. Where
    they have several, each text is counted by itself.
    """
    ids = [F.min("id").alias("first"), F.max("id").alias("last")]
    in_several = F.col("first") < F.col("last")
    groups = stored(chunks.groupBy("key", "passage").agg(*ids)
                    .groupBy("key").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                        (F.count(F.lit(1)) == 1).alias("alike"))
                    .where(in_several), "groups")
    columns = [*key, "start", "stop", "first"]
    equal = chunks.join(groups.where("alike"), "key").select(*columns)
    mixed = groups.where(~F.col("alike")).select("key")
    if mixed.isEmpty():
        return equal
    apart = stored(chunks.join(mixed, "key", "left_semi"), "mixed")
    firsts = stored(apart.groupBy("passage").agg(*ids).where(in_several), "mixed-groups")
    return equal.unionByName(apart.join(firsts, "passage").select(*columns))


def without_shared_passages(documents: DataFrame, *, least_words: int = 12,
                            id_col: str = "doc_id", text_col: str = "text",
                            hash_bits: int = 64) -> DataFrame:
    """All rows and columns, with passages that other documents have too cut from the text.

    A passage is any run of two or more whole lines with at least ``least_words`` words
    together. If documents with different ids have it, alike but for white space
    at the ends of lines and for lines without words, the one with the smallest id keeps it and
    the others lose it. Rows with equal ids count as one document, and so do those with a null
    id, which come last. Null texts stay null.

    A rolling hash sets boundaries in the texts by their content. These are counted by a grouped
    aggregate, so one that a third of all documents share costs a row per task. Chunks of lines around
    those that repeat are then grouped by a hash of ``hash_bits`` bits and compared byte for byte.
    Texts are shuffled twice: to take these chunks from them, and to meet what is to be cut.
    """
    spark = documents.sparkSession
    text = F.col(text_col).cast("string")
    key = {"id": F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)),
           "content": F.xxhash64(text)}
    folder = run_dir(spark, "line-chunks")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        # Hashes hardly repeat, so looking them up in a dictionary is lost work.
        (rows.write.option("parquet.enable.dictionary#key", "false")
         .option("parquet.enable.dictionary#boundary", "false").parquet(f"{folder}/{name}"))
        return spark.read.parquet(f"{folder}/{name}")

    least_words = max(least_words, 2)
    boundaries = stored(_boundaries(documents, key, text, least_words), "boundaries")
    chunks = stored(_chunks(documents, key, text, _repeated(boundaries, stored), least_words,
                            hash_bits), "chunks")
    equal = _equal(chunks, key, stored)
    gone = (equal.where(F.col("id") > F.col("first")).groupBy(*key)
            .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("gone")))
    # The caller's columns stay apart from these in a struct, whatever their names.
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text_col]).alias("row")
    rows = documents.select(others, text.alias("text"), *[c.alias(n) for n, c in key.items()])
    hit = line_chunks(rows.join(gone, [*key], "left"),
                      F.when(F.col("gone").isNotNull(), F.col("text")), "lines")
    left = F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without("lines", "gone"))
    return hit.select(*[(left if c == text_col else F.col("row").getField(c)).alias(c)
                        for c in documents.columns])


def _without(lines: str, gone: str) -> Column:
    """The text of ``lines`` without the runs in ``gone``, whose starts and stops both ascend.
    What lies between two of them is taken in one slice."""
    stops = F.concat(F.transform(gone, lambda g: g["start"]), F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda g: g["stop"]))
    return F.array_join(F.zip_with(starts, stops, lambda a, b: F.array_join(
        F.slice(lines, a + 1, F.greatest(b - a, F.lit(0))), "")), "")
