"""Token counts of whole texts from a finite-state form of a piece vocabulary.

A byte-pair vocabulary is compiled into a deterministic transducer over
characters.  A state knows the characters that may still belong to an
unfinished piece and the last piece chosen at each of them; a transition
says by how much the token count changes.  States are made when a text first
needs them, so only the reachable part of the automaton exists.

White space ends every piece that stands before it, whatever came earlier,
so the state map of a chunk of text is short: the unfinished unit at its
head, the count of its complete units, and the unfinished unit at its tail.
Two such maps compose into the map of the joined chunks, which is how texts
longer than a chunk are counted.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.tasks import map_batches, texts_by_id

CHUNK_CHARS = 1 << 16
MEMO_UNITS = 300_000             # counted units that a worker keeps
MEMO_STATES = 250_000            # states that a worker keeps
TOKEN_LIMIT = 4096

SPACE = "▁"                 # how the vocabulary writes a space


class CountingTransducer:
    """Counts the pieces of a text without listing them.

    `scores` maps each ordinary piece to its merge score.  Characters that
    no piece has count one token for each of their UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.prefixes = {p[:i] for p in scores for i in range(1, len(p))}
        self.memo: dict[str, int] = {}
        self._forget_states()

    def _forget_states(self) -> None:
        self.fits: dict[tuple[str, str], bool] = {}
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: list[dict[str, tuple[int, int]]] = []
        self.start = self._number(("", ((None, 0),)))

    def _number(self, state: tuple) -> int:
        found = self.numbers.get(state)
        if found is None:
            found = self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return found

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by repeated best merges, leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _follows(self, left: str | None, piece: str) -> bool:
        if left is None:
            return True
        key = (left, piece)
        if key not in self.fits:
            self.fits[key] = self.merge(left + piece) == [left, piece]
        return self.fits[key]

    def _step(self, number: int, char: str) -> tuple[int, int]:
        """Next state and change of the count; `open` holds the characters of
        an unfinished piece, `ends` the last piece at each of their borders
        and the count there relative to the newest border."""
        open_, ends = self.states[number]
        if char not in self.scores and char not in self.prefixes:
            return self.start, len(char.encode("utf-8", "surrogatepass"))
        seen = open_ + char
        for length in range(len(seen), 0, -1):
            piece = seen[-length:]
            if (length == 1 or piece in self.scores) and self._follows(ends[length - 1][0], piece):
                break
        change = ends[length - 1][1] + 1
        rest = next((seen[i:] for i in range(len(seen)) if seen[i:] in self.prefixes), "")
        borders = ((piece, 0), *((p, n - change) for p, n in ends))[:len(rest) + 1]
        return self._number((rest, borders)), change

    def count_unit(self, unit: str) -> int:
        """Tokens of one unit, read from the start state."""
        state, total, steps = self.start, 0, self.steps
        for char in unit:
            step = steps[state].get(char)
            if step is None:
                step = steps[state][char] = self._step(state, char)
            state = step[0]
            total += step[1]
        return total

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """State map of a chunk: (text before its first unit border, tokens
        between its first and last border, text after the last).  A chunk
        without a border is all in the first part, with None as the count."""
        first = re.search("[^ ] ", chunk)
        if first is None:
            return chunk, None, ""
        last = len(chunk.rstrip(" "))
        last = len(chunk[:chunk.rfind(" ", 0, last)].rstrip(" ")) if last == len(chunk) else last
        return chunk[:first.start() + 1], self.count_units(chunk[first.start() + 1:last]), chunk[last:]

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The state map of two neighbouring chunks; grouping does not matter."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.count_units(a[2] + b[0]) + b[1], b[2]

    def count_units(self, text: str) -> int:
        """Tokens of whole units; each begins with its spaces."""
        if not text:
            return 0
        if "  " in text or text[-1] == " ":
            units = [unit[1:] for unit in re.findall(" +[^ ]*", text)]
        else:
            units = text[1:].split(" ")
        memo = self.memo
        try:
            return sum(map(memo.__getitem__, units))
        except KeyError:
            if len(memo) > MEMO_UNITS:
                memo.clear()
            if len(self.states) > MEMO_STATES:
                self._forget_states()
            for unit in units:
                if unit not in memo:
                    memo[unit] = self.count_unit((" " + unit).replace(" ", SPACE))
            return sum(map(memo.__getitem__, units))

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        text = " " + (text.replace(SPACE, " ") if SPACE in text else text)
        if len(text) <= CHUNK_CHARS:
            return self.count_units(text)
        maps = [self.chunk_map(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:                 # neighbours compose, so the depth is logarithmic
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, inner, tail = maps[0]
        return self.count_units(head) + (inner or 0) + self.count_units(tail)


@lru_cache(maxsize=2)
def compile_model(model: bytes) -> CountingTransducer:
    """The transducer of a serialized sentencepiece BPE model.

    Only models are taken that keep texts as they are, write spaces as
    pieces' first characters and fall back to bytes.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    parsed = proto.ModelProto()
    parsed.ParseFromString(model)
    rules, ordinary = parsed.normalizer_spec, [p for p in parsed.pieces if p.type == 1]
    if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or not parsed.trainer_spec.byte_fallback or parsed.trainer_spec.model_type != 2
            or any(p.type == 4 or SPACE in p.piece.lstrip(SPACE) for p in parsed.pieces)):
        raise ValueError("this model rewrites texts or lets pieces span words")
    return CountingTransducer({p.piece: p.score for p in ordinary})


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, without begin, end or special tokens.

    One row per input row: the id (null stays null), n_bytes (UTF-8),
    n_tokens, and over_limit (more than `limit` tokens).  Null texts count as
    empty.  Other columns of `docs` are left out.  The model file is read on
    the driver; its bytes (well under a megabyte for usual vocabularies)
    travel with the tasks.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def count(batch):
        machine = compile_model(model.value)
        yield {"id": batch.column("id"), "n_bytes": batch.column("n_bytes"),
               "n_tokens": pa.array([machine.count(t.as_py()) for t in batch.column("text")], pa.int64())}

    rows = texts_by_id(docs, id_col, text_col).withColumn(
        "n_bytes", F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")))
    counted = map_batches(rows, count, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32,000-piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(folder, "piece_bpe_32k.model"))
