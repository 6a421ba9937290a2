"""Turning logged conversations into training text, with their roles repaired at least cost.

A conversation is handled in parts of a bounded number of turns, so none has to fit one task. The
repair is still the cheapest for the whole: each part is reduced to its costs from every state of
the turn automaton to every other, and those small tables decide the states at the seams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.llm.tasks import annotate_rows, to_utf8_bytes
from batchyard.llm.turn_automaton import START_STATE, RepairStep, TurnAutomaton
from batchyard.operators.running import with_row_number
from batchyard.operators.skew import TableSize, join_null_safe, lookup_join
from batchyard.runtime.arrow import to_arrow_batches, arrow_schema, batch_rows
from batchyard.runtime.workspace import materialize

TURNS_PER_CHUNK = 1024
TRAINED_ROLE = "assistant"
# Other common names of the roles.
ROLE_ALIASES = {
    "ai": "assistant",
    "bot": "assistant",
    "developer": "system",
    "function": "tool",
    "gpt": "assistant",
    "human": "user",
    "model": "assistant",
}

_SORT_COLUMNS = ("unnumbered", "turn", "role", "text_hash")
_RESULT_SCHEMA = (
    "text string, roles array<string>, assistant_spans array<struct<start: int, end: int>>, "
    "n_turns bigint, n_merged bigint, n_relabelled bigint, n_inserted bigint, repair_cost double"
)


@dataclass(frozen=True)
class ChatTemplate:
    """How messages are written; by default in the ChatML layout."""

    begin: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_end: str = "\n"
    between_merged: str = "\n\n"

    def defused(self, text: str) -> str:
        """The text with a space inside each marker, so that no turn can forge a message."""
        markers = "|".join(
            re.escape(marker) for marker in (self.begin, self.end) if marker.strip()
        )
        return re.sub(f"(?={markers})(.)", r"\1 ", text) if markers else text


class _Transcript:
    """One part's text. Its first message may have been opened by the part before."""

    def __init__(self, template: ChatTemplate, open_role: str):
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self._template, self._role = template, open_role
        self._length = 0
        self._is_trained = open_role == TRAINED_ROLE

    def add(self, step: RepairStep, text: str) -> None:
        self.insert(step.inserted)
        if step.merges:
            self._write(self._template.between_merged, self._is_trained)
        else:
            self._open(step.role, is_trained=step.role == TRAINED_ROLE)
        self._write(self._template.defused(text), self._is_trained)

    def insert(self, roles: Sequence[str]) -> None:
        for role in roles:
            self._open(role, is_trained=False)

    def close(self) -> None:
        if self._role != START_STATE:
            self._write(self._template.end, self._is_trained)
            self._write(self._template.after_end)

    def _open(self, role: str, is_trained: bool) -> None:
        self.close()
        self._write(self._template.begin + role + self._template.after_role)
        self._role, self._is_trained = role, is_trained
        self.roles.append(role)

    def _write(self, text: str, is_trained: bool = False) -> None:
        start, self._length = self._length, self._length + len(text)
        self.pieces.append(text)
        if is_trained:
            if self.spans and self.spans[-1][1] == start:
                start = self.spans.pop()[0]
            self.spans.append((start, self._length))


def format_conversations(
    turns: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Repair the roles of conversations and render them as text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has a row per ``conv_id`` and ``part`` of ``turns_per_part`` turns, counted from 0, and
    a conversation's ``text`` is that of its parts end to end. With it come the ``roles`` of the
    messages, the ``assistant_spans`` to train on (code points, never an inserted message),
    ``n_turns``, ``n_merged``, ``n_relabelled``, ``n_inserted`` and ``repair_cost``.

    A repeated row counts once. Turns without a number come last, and ties go by role and then by a
    hash of the text. Roles are compared without case or padding and may be aliases; a null or
    unknown one is guessed. A null text is empty, and rows without ``conv_id`` are one conversation.
    """
    require_positive(turns_per_part=turns_per_part)
    turns = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        _normalize_role(automaton).alias("role"),
        F.xxhash64(to_utf8_bytes()).alias("text_hash"),
        to_utf8_bytes().cast("string").alias("text"),
    )
    long = turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    long = materialize(long.select("conv_id"), "long-conversations")
    size = TableSize.of(long)
    short_turns = (
        lookup_join(turns, long, ["conv_id"], "left_anti", size) if size.rows else turns
    )
    parts = _collect_chunk_turns(
        short_turns.withColumn("part", F.lit(0).cast("bigint"))
    )
    parts = parts.withColumns(
        {"entry": F.lit(START_STATE), "leave": F.lit(None).cast("string")}
    )
    if size.rows:
        long_turns = lookup_join(turns, long, ["conv_id"], "left_semi", size)
        parts = parts.unionByName(
            _chunk_with_boundary_states(long_turns, automaton, turns_per_part)
        )

    def render(
        texts: list[bytes], said: list[str | None], entry: str, leave: str | None
    ) -> tuple:
        steps = automaton.repair(said, entry, leave)
        ending = automaton.ending(steps[-1].role) if leave is None else RepairStep(0)
        transcript = _Transcript(template, entry)
        for step, text in zip(steps, texts):
            transcript.add(step, text.decode(errors="replace"))
        if leave is None:
            transcript.insert(ending.inserted)
            transcript.close()
        return (
            "".join(transcript.pieces),
            transcript.roles,
            transcript.spans,
            len(steps),
            sum(step.merges for step in steps),
            sum(step.role != role for step, role in zip(steps, said)),
            sum(len(step.inserted) for step in (*steps, ending)),
            sum(step.cost for step in (*steps, ending)),
        )

    inputs = ["texts", "said", "entry", "leave"]
    return annotate_rows(parts, list(map(F.col, inputs)), _RESULT_SCHEMA, render).drop(
        *inputs
    )


def _normalize_role(automaton: TurnAutomaton) -> Column:
    names = {
        name: role for name, role in ROLE_ALIASES.items() if role in automaton.roles
    }
    names |= {role: role for role in automaton.roles}
    known = F.create_map(*map(F.lit, chain.from_iterable(names.items())))
    return F.try_element_at(known, F.lower(F.trim(F.col("role").cast("string"))))


def _collect_chunk_turns(turns: DataFrame) -> DataFrame:
    """One row per part, with its ``texts`` and the roles ``said`` in order."""
    ordered = F.sort_array(F.collect_set(F.struct(*_SORT_COLUMNS, "text")))
    return (
        turns.groupBy("conv_id", "part")
        .agg(ordered.alias("turns"))
        .selectExpr(
            "conv_id",
            "part",
            "CAST(turns.text AS array<binary>) texts",
            "turns.role said",
        )
    )


def _chunk_with_boundary_states(
    turns: DataFrame, automaton: TurnAutomaton, turns_per_part: int
) -> DataFrame:
    """The parts of long conversations, each with the states in which to enter and leave it."""
    placed = with_row_number(
        materialize(turns.distinct(), "turns"), "place", _SORT_COLUMNS, ["conv_id"]
    )
    parts = _collect_chunk_turns(
        placed.withColumn("part", F.expr(f"(place - 1) div {turns_per_part}"))
    )
    parts = annotate_rows(
        parts,
        [F.col("said")],
        "costs array<array<double>>",
        lambda said: (automaton.costs_through(said),),
    )
    parts = materialize(parts, "conversation-parts")
    declared = (
        parts.select("conv_id", "part")
        .schema.add("entry", "string")
        .add("leave", "string")
    )
    schema = arrow_schema(declared)

    def choose_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(
            chain.from_iterable(map(batch_rows, batches)), itemgetter(0)
        ):
            seams = _find_optimal_boundary_states(
                automaton, (costs for _, _, costs in rows)
            )
            yield from to_arrow_batches(((conv_id, *seam) for seam in seams), schema)

    summaries = parts.select("conv_id", "part", "costs").repartition("conv_id")
    seams = summaries.sortWithinPartitions("conv_id", "part").mapInArrow(
        choose_seams, declared
    )
    return join_null_safe(parts.drop("costs"), seams, ["conv_id", "part"])


def _find_optimal_boundary_states(
    automaton: TurnAutomaton, tables: Iterator[list[list[float]]]
) -> Iterator[tuple[int, str, str | None]]:
    """Each part's number and its two states. Only one byte per part and state is kept."""
    states = automaton.states
    costs = automaton.costs_through([])[states.index(START_STATE)]
    origins = bytearray()
    for table in tables:
        ways = [list(map(sum, zip(costs, arrivals))) for arrivals in zip(*table)]
        costs = list(map(min, ways))
        origins.extend(map(list.index, ways, costs))
    state, leave = automaton.cheapest_end(costs), None
    for part in reversed(range(len(origins) // len(states))):
        state = origins[part * len(states) + state]
        yield part, states[state], leave
        leave = states[state]
