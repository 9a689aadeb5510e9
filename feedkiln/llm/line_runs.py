"""Removal of line runs that repeat across a corpus.

Every line of a document starts a suffix of its sequence of line ids. Prefix doubling names
the first 1, 2, 4, ... lines of each suffix: a longer name is made of two shorter ones. Two
such names, one at either end, name any run between. Two kinds of runs are named: the
shortest that holds the least number of words from each line on, and the shortest that does
so up to each line. Equal runs form one interval of the suffix array. Its first member in
corpus order keeps these lines and the later ones lose them. Every line of a longer run that
repeats lies in a run of either kind inside it, so together they add up to the longest runs
that repeat, however long they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A run of lines counts as repeated from this many words on.
LEAST_WORDS = 50


def _shortest_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """The shortest runs of ``least_words`` from and up to each line: place, lines, name."""
    # A null element after the last line marks the end of the text.
    lines = F.expr(r"""posexplode(concat(
        transform(split(text, '\n'), l -> struct(
            xxhash64(trim(l)) as id, size(array_remove(split(trim(l), ' '), '')) as words)),
        array(cast(null as struct<id: bigint, words: int>))))""")
    rows = (docs.where("text is not null")
            .select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("line", "value"))
            .select("doc_id", "text_hash", "line", "value.*")
            # Blank lines belong to no run of their own, but go with one that they stand in.
            .where("words > 0 or id is null")
            .repartition("doc_id", "text_hash")
            .dropDuplicates(["doc_id", "text_hash", "line"]))
    document = Window.partitionBy("doc_id", "text_hash")
    order = document.orderBy("line")
    doubled = rows.withColumns({
        "place": F.row_number().over(order), "stop": F.lag("line").over(order) + 1}).withColumn("words_before", F.coalesce(
        F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # Each line has a word or more, so a shortest run has no more lines than it needs words.
    lengths = [1 << k for k in range(least_words.bit_length())]
    doubled = doubled.withColumn("name1", F.col("id"))
    for n in lengths[:-1]:
        other = F.lead(f"name{n}", n).over(order)
        doubled = doubled.withColumn(f"name{2 * n}", F.when(
            other.isNotNull() & F.col(f"name{n}").isNotNull(), F.xxhash64(f"name{n}", other)))
    doubled = doubled.withColumn("last_words", F.lag("words").over(order))
    for n in lengths:
        doubled = doubled.withColumn(f"past{n}", F.lag(f"name{n}", n).over(order))
    # The first line behind a run from here is the nearest with so many more words before it,
    # and a run that ends before this line begins at the nearest with so many fewer.
    behind = (document.orderBy(F.desc("words_before"))
              .rangeBetween(Window.unboundedPreceding, -least_words))
    ahead = document.orderBy("words_before").rangeBetween(Window.unboundedPreceding, -least_words)
    doubled = (doubled
               .withColumn("begin", F.last(F.struct("line", "place", "words_before", *[f"name{n}" for n in lengths])).over(ahead))
               .withColumn("end", F.last(F.struct("place", "stop", *[f"past{n}" for n in lengths])).over(behind)))

    def run(begin: str, end: str) -> Column:
        reach = F.col(f"{end}place") - F.col(f"{begin}place")
        name = F.coalesce(*[F.when(reach >= n, F.xxhash64(reach, f"{begin}name{n}", f"{end}past{n}"))
                            for n in reversed(lengths)])
        return F.struct(F.col(f"{begin}line").alias("line"),
                        (F.col(f"{end}stop") - F.col(f"{begin}line")).alias("reach"), name.alias("name"))

    # A run up to here that is also the shortest from its first line on is named there.
    longer = F.col("words_before") - F.col("last_words") - F.col("begin.words_before") >= least_words
    runs = F.array(F.when(F.col("end").isNotNull(), run("", "end.")), F.when(longer, run("begin.", "")))
    return (doubled.select("doc_id", "text_hash", F.explode(F.array_compact(runs)).alias("run"))
            .select("doc_id", "text_hash", "run.*"))


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, text_hash, cuts) of each document that repeats lines from further up.

    ``cuts`` lists line ranges as (line, reach), lines counted from 0; ranges may overlap.
    The corpus is ordered by doc_id, then line.
    """
    runs = _shortest_runs(docs, least_words)
    place = F.struct("doc_id", "text_hash", "line")
    intervals = (runs.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
    return (runs.join(intervals, "name").where(place > F.col("first"))
            .groupBy("doc_id", "text_hash")
            .agg(F.sort_array(F.collect_list(F.struct("line", "reach"))).alias("cuts")))


def remove_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS,
                         drop_emptied: bool = False) -> DataFrame:
    """``docs`` without the later copies of line runs of ``least_words`` words or more.

    All columns stay, and so do all rows unless ``drop_emptied`` removes those of which
    nothing is left. ``text`` loses the repeated lines. Runs repeat within a document too. Lines
    compare without spaces at their ends, and words are what spaces part. Blank lines count
    for nothing: they only go where a repeated run goes on behind them. Null texts stay null. Rows that share doc_id and text count as one
    document and come out alike.
    """
    cuts = repeated_runs(docs, least_words)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    joined = rows.join(cuts, rows["row.doc_id"].eqNullSafe(cuts["doc_id"])
                       & (rows["text_hash"] == cuts["text_hash"]), "left")
    # Cuts are in order, so a line goes if the furthest end of those begun lies behind it.
    kept = F.expr(r"""array_join(aggregate(cuts,
        struct(cast(array() as array<string>) as kept, 0 as done, split(row.text, '\n') as lines),
        (state, cut) -> struct(
            if(cut.line > state.done,
               concat(state.kept, slice(state.lines, state.done + 1, cut.line - state.done)),
               state.kept) as kept,
            greatest(state.done, cut.line + cut.reach) as done, state.lines as lines),
        state -> concat(state.kept, slice(state.lines, state.done + 1, size(state.lines)))), '\n')""")
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(kept)
    if drop_emptied:
        joined = joined.where(F.col("cuts").isNull() | (text != ""))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c)
                           for c in docs.columns])
