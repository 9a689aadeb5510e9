"""Repair of the turn structure of conversations.

A sound conversation may open with a system turn; then user and assistant alternate and the
assistant has the last word. ``plan_repairs`` finds the cheapest edits that restore this,
``apply_repairs`` carries them out.

Each turn becomes a symbol for its role and fault. Re-Pair gives the most frequent pair of
neighbouring symbols in all conversations a symbol of its own, again and again. Every symbol
has one table of costs: from each state of the grammar of roles to each other one, the
cheapest edits of the turns that it stands for. The table of a pair is the min-plus product
of its parts' tables, so what many conversations have in common is solved once for all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkiln.llm.storage import Stash

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: An undeleted turn that breaks off costs this much more.
TRUNCATED_COST = 1

#: States of the grammar: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
#: The turn that may be inserted in each state, or take the place of one with another role.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
#: Inserted turns that end a conversation properly from each state.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: Symbols of turns: one row per fault, one letter per role (system, user, assistant, other).
ROLES = "sua-"
SYMBOLS = {"sound": "abcd", "blank": "efgh", "duplicate": "ijkl", "truncated": "mnop"}

#: Most rounds of pairing and most pairs that get a symbol in each. They bound the table of
#: rules; whatever stays unpaired is solved symbol by symbol, so results do not depend on them.
ROUNDS, PAIRS_PER_ROUND = 5, 64
FIRST_RULE = 0x100

PLAN = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string")
REPAIRED = "conv_id {id}, place long, edit string, role string, text string"


class Step(NamedTuple):
    """The cheapest edits from one state to another: their cost and letters.

    ``letters`` is a rope: text, or a pair of ropes. ``order`` sorts the steps of one state
    by their letters. Edits of the same turns never begin with one another, because each
    turn's edit ends them, so parts compare like wholes.
    """

    cost: int
    order: int
    letters: str | tuple


def spell(rope: str | tuple) -> str:
    out, stack = [], [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            out.append(top)
        else:
            stack += top[::-1]
    return "".join(out)


def _ranked(found: dict) -> dict:
    """Number the steps of each state by their sort keys."""
    table = {}
    for state in range(4):
        own = sorted((key, end) for (start, end), (_, key, _) in found.items() if start == state)
        for place, (_, end) in enumerate(own):
            cost, _, letters = found[state, end]
            table[state, end] = Step(cost, place, letters)
    return table


def turn_table(symbol: str) -> dict:
    """The steps that one turn allows, with turns inserted before it."""
    fault, role = next((f, ROLES[s.index(symbol)]) for f, s in SYMBOLS.items() if symbol in s)
    found: dict = {}
    for start in range(4):
        state, inserted = start, ""
        for _ in range(3):
            ends = [(DELETE, state)]
            if fault in ("sound", "truncated"):
                ends += [(REROLE, STEPS[state, NEXT_ROLE[state][0]])]
                ends += [(KEEP, STEPS[state, role])] if (state, role) in STEPS else []
            for edit, end in ends:
                cost = COST[INSERT] * len(inserted) + COST[edit]
                cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
                option = (cost, inserted + edit, inserted + edit)
                found[start, end] = min(found.get((start, end), option), option)
            inserted += INSERT
            state = STEPS[state, NEXT_ROLE[state][0]]
    return _ranked(found)


def pair_table(left: dict, right: dict) -> dict:
    """The min-plus product of two tables."""
    found: dict = {}
    for (start, middle), a in left.items():
        for end in range(4):
            if b := right.get((middle, end)):
                option = (a.cost + b.cost, (a.order, b.order), (a.letters, b.letters))
                if (start, end) not in found or option[:2] < found[start, end][:2]:
                    found[start, end] = option
    return _ranked(found)


class Grammar:
    """Pairs of symbols that have a symbol of their own, and the table of every symbol."""

    def __init__(self):
        self.rules: list[tuple[str, str]] = []
        self.tables = {s: turn_table(s) for s in "".join(SYMBOLS.values())}

    def add(self, pair: str) -> None:
        symbol = chr(FIRST_RULE + len(self.rules))
        self.rules.append((pair, symbol))
        self.tables[symbol] = pair_table(self.tables[pair[0]], self.tables[pair[1]])

    def compress(self, symbols: str) -> str:
        for pair, symbol in self.rules:
            symbols = symbols.replace(pair, symbol)
        return symbols

    def solve(self, symbols: str) -> tuple[int, str]:
        """The cost and the letters of the cheapest edits, the least letters among equals."""
        rest = {state: (COST[INSERT] * len(end), end) for state, end in ENDINGS.items()}
        for symbol in reversed(self.compress(symbols)):
            best: dict = {}
            for (start, end), step in self.tables[symbol].items():
                cost, letters = rest[end]
                option = (cost + step.cost, step.order, (step.letters, letters))
                if start not in best or option[:2] < best[start][:2]:
                    best[start] = option
            rest = {state: (cost, letters) for state, (cost, _, letters) in best.items()}
        return rest[START][0], spell(rest[START][1])


def learn_grammar(sequences: DataFrame) -> Grammar:
    """Re-Pair over ``sequences`` (symbols, n): how many conversations have which symbols.

    A round takes the most frequent pairs that share no symbol, as each of them leaves the
    others' counts as they are. Only the chosen pairs reach the driver.
    """
    grammar = Grammar()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: Counter = Counter()
        for batch in batches:
            for symbols, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                short = grammar.compress(symbols)
                for pair, times in Counter(map("".join, zip(short, short[1:], strict=False))).items():
                    pairs[pair] += n * times
        yield pa.RecordBatch.from_arrays([pa.array(pairs.keys(), pa.string()), pa.array(pairs.values(), pa.int64())],
                                         names=["pair", "times"])

    for _ in range(ROUNDS):
        frequent = (sequences.mapInArrow(count, "pair string, times long").groupBy("pair")
                    .agg(F.sum("times").alias("times")).where("times > 1")
                    .orderBy(F.desc("times"), "pair").limit(PAIRS_PER_ROUND).collect())
        used: set[str] = set()
        for pair in (row.pair for row in frequent):
            if used.isdisjoint(pair):
                used.update(pair)
                grammar.add(pair)
        if not used:
            break
    return grammar


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space, and their place in order."""
    # Turns of one number stand in the order of role and digest; equal ones are alike.
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.md5("text"))


def _symbol(earlier: Column) -> Column:
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", SYMBOLS["blank"]).when(earlier, SYMBOLS["duplicate"])
             .when(~last.isin(".", "!", "?"), SYMBOLS["truncated"]).otherwise(SYMBOLS["sound"]))
    role = F.expr(" ".join(["case left(role, 1)", *[f"when '{r}' then {i}" for i, r in enumerate(ROLES[:3], 1)],
                            f"else {len(ROLES)} end"]))
    return F.substring(fault, role, F.lit(1))


def _by_conversation(rows: DataFrame, *order: str | Column) -> DataFrame:
    """All rows of a conversation in one task, in order, to be read as a stream."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn`` (a number), ``role`` and ``text``; other columns are
    ignored. Turns stand in the order of ``turn``, nulls first, those of one number by role
    and by the digest of their text. A null role or text counts as one space, and rows
    without conv_id form one conversation.

    A turn counts for its first fault: ``blank`` (nothing but white space), ``duplicate``
    (same role and text earlier on), ``truncated`` (no end mark). ``gaps`` counts missing
    turn numbers and ``illegal`` neighbours whose roles may not follow each other. Edits
    keep a turn, give it the user's or assistant's role (2), delete it (3, required for blank
    and duplicate ones) or insert an empty one (2); truncated turns that stay cost 1 more.
    ``audit`` has the first letter of each edit in order, the least such text among equally
    cheap ones; its length is the only thing here that grows with a single conversation.
    """
    stash = Stash(turns.sparkSession, "conversations")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    coded = (_turns(turns).withColumn("symbol", _symbol(F.row_number().over(same) > 1))
             .select("conv_id", "turn", "role", "digest", "symbol"))
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, symbols, numbers, first, last = None, [], 0, None, None
        names = ["conv_id", "symbols", "gaps"]

        def done() -> pa.RecordBatch:
            gaps = last - first + 1 - numbers if numbers else 0
            return pa.RecordBatch.from_arrays(
                [pa.array([own[0]], id_arrow), pa.array(["".join(symbols)]), pa.array([gaps], pa.int64())], names=names)

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for conv, turn, symbol in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != (conv,):
                    if own:
                        yield done()
                    own, symbols, numbers, first, last = (conv,), [], 0, None, None
                symbols.append(symbol)
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
        if own:
            yield done()

    joined = stash.keep(_by_conversation(coded, F.asc_nulls_first("turn"), "role", "digest")
                        .select("conv_id", F.col("turn").cast("long"), "symbol")
                        .mapInArrow(join, f"conv_id {id_type}, symbols string, gaps long"))
    grammar = learn_grammar(stash.keep(joined.groupBy("symbols").agg(F.count("*").alias("n"))))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solved = lru_cache(4096)(grammar.solve)
        for batch in batches:
            symbols = batch.column(1).to_pylist()
            found = [solved(s) if len(s) < 1000 else grammar.solve(s) for s in symbols]
            counts = [[sum(map(s.count, SYMBOLS[f])) for s in symbols] for f in ("blank", "duplicate", "truncated")]
            columns = [*counts, list(map(_illegal, symbols)), [c for c, _ in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *[pa.array(c, pa.int64()) for c in columns],
                 pa.array([a for _, a in found], pa.string())], names=PLAN_COLUMNS)

    return joined.mapInArrow(solve, PLAN.format(id=id_type))


PLAN_COLUMNS = [column.split()[0] for column in PLAN.split(", ")]
_ROLE_OF = str.maketrans({s: r for row in SYMBOLS.values() for s, r in zip(row, ROLES, strict=True)})


def _illegal(symbols: str) -> int:
    roles = symbols.translate(_ROLE_OF)
    return max(0, len(roles) - 1) - sum(map(roles.count, ("su", "ua", "au")))


def apply_repairs(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), edit, role and text.

    ``plan`` comes from ``plan_repairs`` of the same ``turns``. All turns of a conversation
    come out of one task, in order, and are read as a stream, so its length is not bounded
    by memory. Inserted turns have an empty text; deleted ones are left out.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    rows = _turns(turns).select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"),
                                "role", "digest", "text")
    # A conversation's plan stands before its turns.
    plans = plan.selectExpr("conv_id", "0", "cast(null as bigint)", "''", "''", "audit")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, end, state, place, conv = "", 0, 0, START, 0, None
        for batch in batches:
            out: list[tuple] = []

            def put(letter: str, role: str, text: str) -> None:
                nonlocal state, place
                out.append((conv, place, letter, role, text))
                state, place = STEPS[state, role[0]], place + 1

            def insert() -> None:
                nonlocal at
                while audit[at:at + 1] == INSERT:
                    put(INSERT, NEXT_ROLE[state], "")
                    at += 1

            for conv_id, kind, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not kind:
                    audit, at, state, place, conv = text, 0, START, 0, conv_id
                    end = len(audit.rstrip(INSERT))
                    continue
                insert()
                letter, at = audit[at], at + 1
                if letter != DELETE:
                    put(letter, role if letter == KEEP else NEXT_ROLE[state], text)
                if at == end:
                    insert()
            fields = [pa.array(c) for c in zip(*out, strict=True)] if out else [pa.array([])] * 5
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([f.cast(t) for f, t in zip(fields, types, strict=True)],
                                             names=["conv_id", "place", "edit", "role", "text"])

    both = _by_conversation(rows.union(plans), "kind", F.asc_nulls_first("turn"), "role", "digest")
    return both.select("conv_id", "kind", "role", "text").mapInArrow(edit, REPAIRED.format(id=id_type))


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the lines ``role:text`` of repaired turns.

    ``repaired`` comes straight from ``apply_repairs``, whose order it relies on.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        own, digest, id_arrow = None, None, pa.int64()

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([own[0]], id_arrow), pa.array([digest.hexdigest()])],
                                              names=["conv_id", "repaired_sha256"])

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != (conv,):
                    if own:
                        yield done()
                    own, digest = (conv,), hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if own:
            yield done()

    return repaired.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {id_type}, repaired_sha256 string")
