"""Convert raw transcripts to chat-formatted text.

A hidden Markov model labels each line as starting or continuing a turn of some role. It combines
speaker marker features with role transition probabilities, so it can assign roles to unseen speaker
names and ignore false markers such as a line that begins with "Note:".
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standin.llm.chunks import Columns, map_text_column, map_chunks
from standin.llm.hash_arrays import ShardedLookupTable
from standin.sources.scratch import materialize, scratch_path

ROLES = ("system", "user", "assistant", "tool")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPEAKER_NAME_PATTERN = r"[^\W\d_]\w{0,19}(?: \w{1,19})?"
# Supported speaker marker styles, optionally preceded by a timestamp.
_SPEAKER_MARKER_RE = re.compile(
    r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:"
    rf"\*\*(?P<bold>{_SPEAKER_NAME_PATTERN})(?::\*\*|\*\*:)"
    rf"|#{{1,4}} (?P<heading>{_SPEAKER_NAME_PATTERN})(?::|$)"
    rf"|\[(?P<bracket>{_SPEAKER_NAME_PATTERN})\]:?"
    rf"|<\|?(?P<angle>{_SPEAKER_NAME_PATTERN})\|?>"
    rf"|(?P<prompt>{_SPEAKER_NAME_PATTERN})>"
    rf"|(?P<colon>{_SPEAKER_NAME_PATTERN}):"
    r")(?: |$)"
)
# States are encoded as 2 * role index for a turn start and 2 * role index + 1 for a continuation.
_NUM_STATES = 2 * len(ROLES)
_TRANSITION_FEATURE = "after"
_SMOOTHING = 0.5
# A name seen with only one role is strong evidence, so names get minimal smoothing.
_NAME_SMOOTHING = 0.01
_NAME_CACHE_SIZE = 1 << 14
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class TranscriptLine:
    text: str
    unmarked: str
    features: Mapping[str, str]


def parse_transcript_lines(transcript: str) -> list[TranscriptLine]:
    """Split a transcript into lines and extract the model features of each."""
    texts = re.split(r"\r?\n", transcript)
    markers = [_SPEAKER_MARKER_RE.match(text) for text in texts]
    primary_style = next((marker.lastgroup for marker in markers if marker), None)
    names = [marker and marker[marker.lastgroup].lower() for marker in markers]
    name_counts = Counter(
        name
        for name, marker in zip(names, markers)
        if marker and marker.lastgroup == primary_style
    )
    speaker_order = {name: index for index, name in enumerate(name_counts)}

    lines = []
    in_code = False
    prev_line_type = "start"
    for text, marker, name in zip(texts, markers, names):
        is_primary = marker and marker.lastgroup == primary_style
        speaker = (
            f"{min(speaker_order[name], 3)} {'again' if name_counts[name] > 1 else 'once'}"
            if is_primary
            else str(bool(marker))
        )
        shape = (
            "code"
            if in_code
            else (
                "blank"
                if not text.strip()
                else "question" if text.endswith("?") else "text"
            )
        )
        features = {
            "name": name or "",
            "speaker": speaker,
            "shape": shape,
            "above": prev_line_type,
        }
        lines.append(
            TranscriptLine(text, text[marker.end() :] if marker else text, features)
        )
        in_code ^= text.count("```") % 2 == 1
        prev_line_type = (
            "blank"
            if shape == "blank"
            else "marker" if marker and marker.end() == len(text) else "text"
        )
    return lines


@dataclass(frozen=True)
class _SpeakerNameCounts:
    """Counts per speaker name and state. They grow with the corpus, so tasks look them up in storage."""

    counts: ShardedLookupTable
    totals: np.ndarray

    @classmethod
    def write(cls, counts_df: DataFrame, output_dir: str) -> _SpeakerNameCounts:
        state_sums = (
            F.sum(F.when(F.col("state") == state, F.col("count")).otherwise(0))
            for state in range(_NUM_STATES)
        )
        n_names, *totals = counts_df.agg(F.count_distinct("value"), *state_sums).first()
        key = F.xxhash64(F.concat_ws(" ", "state", "value"))
        lookup_table = ShardedLookupTable.write(
            counts_df.select(key.alias("key"), F.col("count").alias("value")),
            output_dir,
        )
        return cls(lookup_table, np.array(totals) + n_names * _NAME_SMOOTHING)

    @cached_property
    def likelihoods(self) -> Callable[[str], np.ndarray]:
        """Cached lookup of a name's smoothed log probability per state. Unseen names score zero in every state."""

        @lru_cache(_NAME_CACHE_SIZE)
        def get_log_probs(name: str) -> np.ndarray:
            keys = [
                xxhash.xxh64_intdigest(f"{state} {name}".encode(), _SPARK_HASH_SEED)
                for state in range(_NUM_STATES)
            ]
            counts = self.counts.look_up(np.array(keys, np.uint64))
            return (
                np.log((counts + _NAME_SMOOTHING) / self.totals)
                if counts.any()
                else np.zeros(_NUM_STATES)
            )

        return get_log_probs

    def __reduce__(self) -> tuple[type, tuple]:
        return _SpeakerNameCounts, (self.counts, self.totals)


@dataclass(frozen=True)
class RoleModel:
    """Hidden Markov model of speaker roles, holding initial, transition and emission log probabilities."""

    transitions: np.ndarray
    emissions: Mapping[str, Mapping[str | None, np.ndarray]]
    names: _SpeakerNameCounts

    @classmethod
    def fit(cls, labelled_df: DataFrame, output_dir: str | None = None) -> RoleModel:
        """Fit the model from counts over all rows of ``labelled_df(transcript, turn_starts)``.

        ``turn_starts`` lists ``(line, role)`` for each turn, with zero-based line numbers. Turns with a
        role outside ``ROLES`` are ignored. Speaker name counts are written to ``output_dir``. If it is
        omitted, they go to scratch storage that lasts only as long as the Spark application.
        """
        spark = labelled_df.sparkSession

        def count_observations(chunk: pa.RecordBatch) -> Columns:
            counts = Counter(
                observation
                for row in chunk.to_pylist()
                for observation in _extract_observations(**row)
            )
            features, values, states = zip(*counts) if counts else ((), (), ())
            return {
                "feature": features,
                "value": values,
                "state": states,
                "count": list(counts.values()),
            }

        valid_df = labelled_df.select(
            F.make_valid_utf8("transcript").alias("transcript"), "turn_starts"
        ).dropna()
        partial_counts_df = map_chunks(
            valid_df,
            count_observations,
            "feature string, value string, state int, count long",
            text="transcript",
        )
        priors = F.array(
            *(F.struct(*map(F.lit, prior)) for prior in _role_name_priors())
        )
        partial_counts_df = partial_counts_df.union(
            spark.range(1).select(F.inline(priors))
        )
        counts_df = materialize(
            partial_counts_df.groupBy("feature", "value", "state").agg(
                F.sum("count").alias("count")
            ),
            "counts",
        )
        is_name = F.col("feature") == "name"
        name_counts = _SpeakerNameCounts.write(
            counts_df.where(is_name), output_dir or scratch_path(spark, "speaker-names")
        )
        # All other features have a small, fixed cardinality, so they are safe to collect.
        return cls._from_counts(counts_df.where(~is_name).collect(), name_counts)

    @classmethod
    def _from_counts(
        cls,
        counts: Sequence[tuple[str, str, int, int]],
        name_counts: _SpeakerNameCounts,
    ) -> RoleModel:
        tables: dict[str, dict[str | None, np.ndarray]] = {_TRANSITION_FEATURE: {}}
        for feature, value, state, count in counts:
            tables.setdefault(feature, {}).setdefault(value, np.zeros(_NUM_STATES))[
                state
            ] += count

        transition_counts = tables.pop(_TRANSITION_FEATURE)
        smoothed = (
            np.array(
                [
                    transition_counts.get(str(state), np.zeros(_NUM_STATES))
                    for state in [*range(_NUM_STATES), None]
                ]
            )
            + _SMOOTHING
        )
        from_state, to_state = np.indices(smoothed.shape)
        smoothed[(to_state % 2 == 1) & (from_state // 2 != to_state // 2)] = np.finfo(
            float
        ).tiny
        transitions = np.log(smoothed) - np.log(smoothed.sum(axis=1, keepdims=True))
        return cls(
            transitions,
            {feature: _emission_log_probs(table) for feature, table in tables.items()},
            name_counts,
        )

    def parse(self, transcripts_df: DataFrame) -> DataFrame:
        """Replace ``transcript`` in each row with ``turns``, an array of ``(role, text)``.

        Speaker markers and blank lines around a turn are dropped. A null or blank transcript has no turns.
        An existing ``turns`` column is overwritten, and all other columns are preserved. Each transcript
        is decoded as a single Viterbi path regardless of length. Empty input returns no rows.
        """
        broadcast_model = transcripts_df.sparkSession.sparkContext.broadcast(self)

        def parse_chunk(chunk: pa.Array) -> Columns:
            return {
                "turns": [
                    broadcast_model.value.turns(transcript or "")
                    for transcript in chunk.to_pylist()
                ]
            }

        passthrough = F.struct("*").withField("transcript", F.lit("")).alias("others")
        packed_df = transcripts_df.select(
            passthrough, F.make_valid_utf8("transcript").alias("text")
        )
        parsed_df = map_text_column(
            packed_df, parse_chunk, "turns array<struct<role: string, text: string>>"
        )
        nested_df = parsed_df.select(
            F.col("others").withField("turns", F.col("turns")).alias("row")
        )
        return nested_df.select("row.*").drop("transcript")

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        if not transcript.strip():
            return []
        lines = parse_transcript_lines(transcript.strip("\r\n"))
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.likeliest_states(lines)):
            if state % 2 == 0:
                turns.append((ROLES[state // 2], [line.unmarked]))
            else:
                turns[-1][1].append(line.text)
        return [(role, "\n".join(texts).strip("\n")) for role, texts in turns]

    def likelihoods(self, line: TranscriptLine) -> np.ndarray:
        """Return the log probability of the line's features in each state."""
        feature_log_probs = (
            table.get(line.features[feature], table[None])
            for feature, table in self.emissions.items()
        )
        return self.names.likelihoods(line.features["name"]) + sum(feature_log_probs)

    def likeliest_states(self, lines: Sequence[TranscriptLine]) -> list[int]:
        """Return the Viterbi path, breaking ties by order in ``ROLES``."""
        scores = self.transitions[-1] + self.likelihoods(lines[0])
        backpointers = np.empty((len(lines) - 1, _NUM_STATES), np.int8)
        for step, line in enumerate(lines[1:]):
            candidate_scores = scores[:, None] + self.transitions[:-1]
            backpointers[step] = candidate_scores.argmax(axis=0)
            scores = candidate_scores.max(axis=0) + self.likelihoods(line)
        path = [int(scores.argmax())]
        for prev_states in backpointers[::-1]:
            path.append(int(prev_states[path[-1]]))
        return path[::-1]


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiters in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<\|(?=im_(start|end)\|>)", "< |")
        return F.concat(
            F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _extract_observations(
    transcript: str, turn_starts: Sequence[Mapping | None]
) -> Iterator[tuple[str, str, int]]:
    """Yield ``(feature, value, state)`` for the features and state transition of each labelled line."""
    role_by_line = {start["line"]: start["role"] for start in turn_starts if start}
    prev_state = None
    for index, line in enumerate(parse_transcript_lines(transcript)):
        if index in role_by_line:
            state = (
                2 * ROLES.index(role_by_line[index])
                if role_by_line[index] in ROLES
                else None
            )
        else:
            state = None if prev_state is None else prev_state | 1
        if state is not None:
            if prev_state is not None or index == 0:
                yield _TRANSITION_FEATURE, str(prev_state), state
            yield from (
                (feature, value, state) for feature, value in line.features.items()
            )
        prev_state = state


def _role_name_priors() -> Iterator[tuple[str, str, int, int]]:
    """Yield pseudocounts that let even an untrained model parse transcripts with role names as speakers."""
    for index, role in enumerate(ROLES):
        yield "name", role, 2 * index, 10
        yield "name", "", 2 * index + 1, 10


def _emission_log_probs(
    counts: Mapping[str | None, np.ndarray],
) -> dict[str | None, np.ndarray]:
    """Return smoothed emission log probabilities. Unseen values use the None key, which is zero in every state."""
    smoothed = np.array(list(counts.values())) + _SMOOTHING
    return dict(zip(counts, np.log(smoothed / smoothed.sum(axis=0)))) | {
        None: np.zeros(_NUM_STATES)
    }
