"""Spelling variants of words: which words differ by one letter, and which of them is the usual form.

All words are kept in a trie, stored as a table of edges. A search follows every word
through it, level by level: a state (word, position in it, node, edits so far) joins the
edges that leave its node, and moves on along the word's next letter, or along another
edge as its one edit. A state that has read its whole word with one edit, at a node where
another word ends, has found a neighbour.

One edit leaves either the first or the last half of a word as it is. So the trie also
holds every word backwards, and each search starts where the first half of its word leads,
where few edges leave a node. An edge names the letters that follow it, so that states
which can't go on aren't kept.

Every level is one join, so words of over ``LONGEST`` letters would take very many. They
are compared with the words that share their first or last half instead, which finds the
same neighbours.

Letters are code points, and words compare exactly. Null words are ignored, repeated words
count together, and an empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

LONGEST = 40
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, least: int = 6) -> DataFrame:
    """(doc_id, run): every longest stretch of Latin letters in the texts, of ``least`` letters or more, with A-Z in lower case."""
    found = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("run")).withColumn("run", F.translate("run", UPPER, LOWER))


def _node(letters: Column, length: Column) -> Column:
    return F.xxhash64("backwards", F.substring(letters, F.lit(1), length))


def _letter(position: Column) -> Column:
    """The letter of ``letters`` behind ``position`` others; empty at the end."""
    return F.substring(F.col("letters"), position + 1, F.lit(1))


def _begin(size: Column) -> Column:
    """How many letters of a word a search skips: half of them, but not the last two."""
    return F.greatest(F.least((size / 2).cast("int"), size - 2), F.lit(0))


def _edges(entries: DataFrame) -> DataFrame:
    """Edges of the trie from the nodes where a search may be: child, letter, the letters that follow and the word that ends there."""
    depth, size = F.col("depth"), F.char_length("letters")
    steps = entries.select("*", F.explode(F.sequence(_begin(size - 1), size - 1)).alias("depth"))
    return steps.groupBy("depth", _node(F.col("letters"), depth).alias("node"), _letter(depth).alias("letter")).agg(
        F.first(_node(F.col("letters"), depth + 1)).alias("child"),
        F.array_join(F.collect_set(_letter(depth + 1)), "").alias("following"),
        F.max(F.when(size == depth + 1, F.col("word"))).alias("ends"),
    )


def _moved(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States after every way along one edge; those that have found a neighbour name it in ``near``."""
    at, size, letter = F.col("position"), F.char_length("letters"), F.col("letter")
    same, first = letter == _letter(at), F.col("edits") == 0
    way = lambda holds, position, edits: F.when(holds, F.struct(position.cast("int").alias("position"), F.lit(edits).alias("edits")))
    ways = F.array(
        way(first & same, at + 1, 0),
        way(~first & same, at + 1, 1),
        way(first & ~same & (at < size), at + 1, 1),  # another letter instead
        way(first, at, 1),  # one more letter
        way(first & (letter == _letter(at + 1)), at + 2, 1),  # one letter less
        way(first & same & (at + 2 == size), size, 1),  # one less at the end
    )
    moved = states.join(edges, "node").select("word", "letters", "backwards", "child", "following", "ends", F.explode(F.array_compact(ways)).alias("way"))
    position, edited = F.col("way.position"), F.col("way.edits") == 1
    done = edited & (position == size)
    goes_on = F.when(edited, F.contains("following", _letter(position))).otherwise(F.col("following") != "")
    return moved.where(F.when(done, F.col("ends").isNotNull() & (F.col("ends") != F.col("word"))).otherwise(goes_on)).select(
        "word", "letters", "backwards", "way.position", F.col("child").alias("node"), "way.edits", F.when(done, F.col("ends")).alias("near")
    )


def _near_by_trie(words: DataFrame) -> DataFrame:
    """(word, near) pairs of words of up to ``LONGEST`` letters."""
    entries = words.select("word", F.col("word").alias("letters"), F.lit(False).alias("backwards")).union(
        words.select("word", F.reverse("word"), F.lit(True))
    )
    edges = stored(_edges(entries), "spelling-edges")
    half = _begin(F.char_length("letters"))
    starts = entries.select("word", "letters", "backwards", half.alias("position"), _node(F.col("letters"), half).alias("node"), F.lit(0).alias("edits"))
    levels = edges.agg(F.min("depth"), F.max("depth")).first()
    found, states = [], None
    for depth in range(levels[0], levels[1] + 1) if levels[0] is not None else ():
        begun = starts.where(F.col("position") == depth)
        states = begun if states is None else begun.union(states.where("near IS NULL").drop("near"))
        states = stored(_moved(states, edges.where(F.col("depth") == depth).drop("depth")), "spelling-states")
        found.append(states.where("near IS NOT NULL").select("word", "near"))
    return reduce(DataFrame.union, found, words.select("word", F.col("word").alias("near")).where("false"))


def _near_by_halves(words: DataFrame) -> DataFrame:
    """(word, near) pairs in which the longer word has over ``LONGEST`` letters."""
    size = F.char_length("word")
    half = lambda length: F.array(F.xxhash64(F.lit(0), F.substring(F.col("word"), F.lit(1), (length / 2).cast("int"))), F.xxhash64(F.lit(1), F.right("word", (length / 2).cast("int"))))
    short = words.where(size >= LONGEST).select(F.col("word").alias("short"), size.alias("length"), F.explode(half(size)).alias("half"))
    lengths = words.where(size > LONGEST).withColumn("length", F.explode(F.array(size - 1, size)))
    long = lengths.select(F.col("word").alias("long"), "length", F.explode(half(F.col("length"))).alias("half"))
    near = short.join(long, ["length", "half"]).where("short != long").where(F.levenshtein("short", "long", 1) == 1)
    return near.select("short", "long").union(near.select("long", "short")).toDF("word", "near")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of different words, both ways round, that one inserted, deleted or replaced letter sets apart."""
    different = words.select("word").where("word IS NOT NULL").distinct()
    short = different.where(F.char_length("word").between(1, LONGEST))
    return _near_by_trie(short).union(_near_by_halves(different)).distinct()


def spelling_forms(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word in the column ``word`` that is long and frequent enough.

    ``form`` is the most frequent near word (ties: the first by code points) if it
    occurs ``ratio`` times as often, else null. ``root`` is where the forms lead in
    the end, the word itself if it has none.
    """
    counted = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)), "spelling-words")
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).join(others, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    roots = stored(forms.withColumn("root", F.coalesce("form", "word")), "spelling-forms")
    most = roots.agg(F.max("n")).first()[0] or 1
    for _ in range(ceil(log2(1 + log(most) / log(ratio)))):  # each round doubles the steps that a root lies ahead
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(ahead, "root").withColumn("root", F.col("further")).drop("further")
    return roots.select("word", "form", "root", "n", "n_near", "form_n")
