"""Repair of conversation structure: the cheapest edits that leave an optional system turn and then pairs of user and assistant.

Per conversation this is a shortest path through a graph without cycles, whose nodes are the
turns handled so far and the role to come.  A path's weight is one big integer: its high
digits are the cost, its low digits the letters of its edits in order, padded with zeros at
the end.  Plain integer minimum therefore finds the cheapest edits and, among equally cheap
ones, those whose letters come first in the alphabet.

Turns reach Python sorted, each twice: first all of a conversation without their texts, to
choose the edits, then with them, to write the result.  No conversation's texts are ever held
together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import col

#: Costs of the edits; a truncated turn that stays costs something too.
KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 3, 3, 4, 3
LETTERS = " DIKR"
#: After nothing, the system turn, a user and an assistant turn: the roles that may follow, and where they lead.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The user or assistant turn that may follow in each state.
TURN = tuple(next(r for r in roles if r != "s") for roles in NEXT)
ROLES = {"u": "user", "a": "assistant"}
FIELDS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the best edits of turns given as role initial and fault."""
    digits = 3 * len(turns) + 2  # more than two turns in a row are never worth inserting
    low = 3 * digits
    letters, closed = (1 << low) - 1, 1 << low + 64

    def edit(letter: str, cost: int, rest: int) -> int:
        """The weight of a path with one more edit in front."""
        return (rest >> low) + cost << low | LETTERS.index(letter) << low - 3 | (rest & letters) >> 3

    def with_inserts(best: list[int]) -> list[int]:
        for _ in range(2):
            best = [min(best[s], edit("I", INSERT, best[NEXT[s][TURN[s]]])) for s in range(4)]
        return best

    best = with_inserts([0, closed, closed, 0])
    for role, fault in reversed(turns):
        new = [edit("D", DELETE, rest) for rest in best]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED * (fault == "truncated")
            for s in range(4):
                new[s] = min(new[s], edit("R", REROLE + extra, best[NEXT[s][TURN[s]]]))
                if role in NEXT[s]:
                    new[s] = min(new[s], edit("K", KEEP + extra, best[NEXT[s][role]]))
        best = with_inserts(new)
    return best[0] >> low, "".join(LETTERS[int(d)] for d in f"{best[0] & letters:o}".zfill(digits)).rstrip()


class Repair:
    """One conversation: its faults, its edits and the digest of what they leave."""

    def __init__(self, key: object):
        self.key, self.turns, self.seen, self.numbers = key, [], set(), set()
        self.audit, self.cost, self.at, self.read, self.state, self.lines, self.sha = None, 0, 0, 0, 0, 0, hashlib.sha256()

    def look(self, turn: int | None, role: str, name: bytes, ending: str) -> None:
        """Take in a turn without its text: its role, a digest of both, and the text's last character that is no space."""
        fault = "blank" if not ending else "duplicate" if name in self.seen else "" if ending in ".!?" else "truncated"
        self.seen.add(name)
        self.turns.append((role[:1], fault))
        if turn is not None:
            self.numbers.add(turn)

    def decide(self) -> None:
        self.cost, self.audit = cheapest_edits(self.turns)

    def write(self, role: str, text: str) -> None:
        self.sha.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        self.lines, self.state = self.lines + 1, NEXT[self.state][role[:1]]

    def insert(self) -> None:
        """Write the turns to insert here."""
        while self.audit[self.at:self.at + 1] == "I":
            self.write(ROLES[TURN[self.state]], "")
            self.at += 1

    def apply(self, role: str, text: str) -> None:
        """Edit the next turn."""
        if self.audit is None:
            self.decide()
        self.insert()
        if self.audit[self.at] != "D":
            self.write(role if self.audit[self.at] == "K" else ROLES[TURN[self.state]], text)
        self.at += 1

    def result(self) -> tuple:
        """The values of ``FIELDS``."""
        self.insert()
        count = lambda fault: sum(f == fault for _, f in self.turns)
        pairs = zip(self.turns, self.turns[1:], strict=False)
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in pairs)
        gaps = max(self.numbers) - min(self.numbers) + 1 - len(self.numbers) if self.numbers else 0
        return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, self.cost, self.audit, self.sha.hexdigest()


def ending(text: Column) -> Column:
    """The last character that is no white space, empty if there is none."""
    return F.right(F.regexp_replace(text, r"[\x20\x09-\x0D]+\z", ""), F.lit(1))


def repaired(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired ``role:text`` lines.

    Turns count in the order of their numbers (nulls first), equal numbers by role and text.
    Each has at most one fault: ``blank``, a ``duplicate`` of an earlier one, or ``truncated``
    (its last sign ends no sentence).  ``gaps`` are missing turn numbers and ``illegal`` the
    neighbours whose roles do not fit.  A null role or text counts as one space; rows with a
    null conversation id are one conversation.  Other columns are ignored.  A task holds a
    digest and the fault of each turn of one conversation, and time grows with the square of
    the longest conversation's number of turns (about a second for 10,000).
    """
    rows = turns.select(col(id_col).alias("id"), col(turn_col).cast("long").alias("turn"), F.coalesce(col(role_col), F.lit(" ")).alias("role"),
                        F.coalesce(col(text_col), F.lit(" ")).alias("text"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    named = rows.select("*", place.alias("place"), F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias("name"), ending(F.col("text")).alias("ending"))
    twice = (named.withColumn("written", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("text", F.when(F.col("written"), F.col("text")))
             .sortWithinPartitions("id", "written", "place").select("id", "written", "turn", "role", "name", "ending", "text"))
    id_type = turns.schema[id_col].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, schema = None, None
        for batch in batches:
            done = []
            schema = schema or pa.schema([batch.schema.field("id"), *((n, pa.string() if t == "string" else pa.int64()) for n, t in (f.split() for f in FIELDS.split(", ")))])
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                for key, written, turn, role, name, end, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    if current is None or key != current.key:
                        done += [current] if current else []
                        current = Repair(key)
                    if written:
                        current.apply(role, text)
                    else:
                        current.look(turn, role, name, end)
            yield rows_of(done, schema)
        if current:
            yield rows_of([current], schema)

    return twice.mapInArrow(repair, f"id {id_type}, {FIELDS}").withColumnRenamed("id", id_col)


def rows_of(repairs: list[Repair], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch with a row per finished conversation."""
    rows = [(r.key, *r.result()) for r in repairs]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)
