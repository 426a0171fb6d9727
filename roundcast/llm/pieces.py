"""SentencePiece encoding with the N-best segmentations of each whole document, and decoding.

All paths through a document's lattice converge at positions that no piece spans, which split it
into *words*. Each distinct word in a batch is segmented once. The N-best paths can differ from the
best path only in the N - 1 words with the smallest score margins, so A* searches only those words.
"""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roundcast.llm.arrays import concat_ranges, compute_start_offsets
from roundcast.llm.documents import with_text_results
from roundcast.llm.lattice import is_utf8_start_byte, Lattice, PieceTrie
from roundcast.sources.shipping import ship_package

N_BEST = 4
DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_SCORE_UNIT = 2.0**-20
_DECODE_BATCH_SIZE = 500
_EDIT_SCHEMA = "struct<start: int, n_replaced: int, ids: array<int>>"
_ENCODED_SCHEMA = (
    "ids array<int>, score double, "
    f"alternatives array<struct<score: double, edits: array<{_EDIT_SCHEMA}>>>, round_trip boolean"
)


class PieceModel:
    """A SentencePiece model with byte fallback. The library only parses it and normalises text."""

    def __init__(self, serialized: bytes) -> None:
        self._serialized = serialized
        self._processor = SentencePieceProcessor(model_proto=serialized)
        self._ids = range(self._processor.get_piece_size())
        self.byte_ids = [i for i in self._ids if self._processor.is_byte(i)]
        if len(self.byte_ids) != 256:
            raise ValueError(
                "the model needs byte fallback, so that any text can be encoded"
            )

    def __reduce__(self) -> tuple:
        return PieceModel, (self._serialized,)

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @cached_property
    def pieces(self) -> dict[int, bytes]:
        """Vocabulary pieces by token id, excluding byte, control, unknown and unused tokens."""
        processor = self._processor
        checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        return {
            i: processor.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            for i in self._ids
            if not any(is_special(i) for is_special in checks)
        }

    @cached_property
    def log_probabilities(self) -> np.ndarray:
        """Lattice scores by token id. Byte tokens get the score of the least likely piece.

        A unigram model stores log probabilities. A BPE model stores integer merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        ids = list(self.pieces)
        scores = np.array([self._processor.get_score(i) for i in ids])
        if (scores == np.round(scores)).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            scores[np.argsort(-scores, kind="stable")] = np.log(weights / weights.sum())
        scores_by_id = np.full(len(self._ids), scores.min())
        scores_by_id[ids] = scores
        return np.round(scores_by_id / _SCORE_UNIT) * _SCORE_UNIT

    @cached_property
    def _trie(self) -> PieceTrie:
        scores = (self.log_probabilities / _SCORE_UNIT).astype(np.int64)
        return PieceTrie(self.pieces, self.byte_ids, scores)

    @cached_property
    def _spellings(self) -> pa.Array:
        bytes_by_id = self.pieces | {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids)
        }
        return pa.array([bytes_by_id.get(i, b"") for i in self._ids], pa.large_binary())

    def normalise(self, text: bytes) -> bytes:
        """Apply the model's text normalisation, which usually adds a leading space."""
        return self._processor.normalize(text).replace(_SPACE_MARK.encode(), b" ")

    def _split(self, texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Split texts into dictionary-encoded words.

        Return the distinct words, each occurrence's index into them, and each text's end offset
        in words.
        """
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        joined = b"".join(texts)
        is_boundary = np.append(
            self._trie.forced_cuts(np.frombuffer(joined, np.uint8)), True
        )
        is_boundary[compute_start_offsets(sizes)] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        ends = np.searchsorted(offsets, np.cumsum(sizes))
        return words.dictionary.to_pylist(), words.indices.to_numpy(), ends

    def encode(self, texts: list[bytes], n_best: int) -> list[tuple]:
        """Return the best token ids, score and alternatives for each text. See `with_pieces`."""
        distinct_words, word_ids, ends = self._split(
            [self.normalise(text) for text in texts]
        )
        lattice = Lattice(self._trie, distinct_words)
        best_ids, lengths, margins = lattice.best_paths()
        ids = best_ids[
            concat_ranges(compute_start_offsets(lengths)[word_ids], lengths[word_ids])
        ]
        id_offsets = np.append(0, np.cumsum(lengths[word_ids]))
        score_sums = np.append(0, np.cumsum(lattice.forward[lattice.lasts][word_ids]))

        bounds = list(zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True))
        candidates = [
            start + _find_smallest_indices(margins[word_ids[start:end]], n_best - 1)
            for start, end in bounds
        ]
        sublattice = Lattice(
            self._trie,
            [distinct_words[i] for i in word_ids[np.concatenate(candidates)]],
        )

        def iter_edits(
            offset: int, positions: np.ndarray, paths: list[list[int]]
        ) -> Iterator[tuple]:
            for position, path in zip(positions.tolist(), paths, strict=True):
                token_start, token_end = id_offsets[position : position + 2].tolist()
                if path != ids[token_start:token_end].tolist():
                    yield token_start - offset, token_end - token_start, path

        rows, word_range = [], range(0)
        for (start, end), positions in zip(bounds, candidates, strict=True):
            offset, score = int(id_offsets[start]), int(
                score_sums[end] - score_sums[start]
            )
            word_range = range(word_range.stop, word_range.stop + len(positions))
            ranked = (
                (
                    (score - penalty) * _SCORE_UNIT,
                    list(iter_edits(offset, positions, paths)),
                )
                for penalty, paths in (
                    sublattice.ranked_paths(word_range) if word_range else ()
                )
            )
            alternatives = list(
                islice((path for path in ranked if path[1]), n_best - 1)
            )
            rows.append(
                (ids[offset : id_offsets[end]], score * _SCORE_UNIT, alternatives)
            )
        return rows

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. See `with_decoded`."""
        ids = id_lists.flatten()
        is_valid = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._ids)))
        valid_ids = pc.if_else(is_valid, ids, None)
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        token_bytes = self._spellings.take(valid_ids).fill_null(b"")
        token_lists = pa.ListArray.from_arrays(
            offsets, token_bytes, mask=id_lists.is_null()
        )
        joined = pc.binary_join(
            token_lists, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        prefix = self.normalise(b"a").removesuffix(b"a")
        texts = (
            None if text is None else text.removeprefix(prefix).decode(errors="replace")
            for text in joined
        )
        return pa.array(texts, pa.string())


def _find_smallest_indices(margins: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` smallest margins in text order. Ties go to earlier words."""
    if n == 0 or len(margins) == 0:
        return np.zeros(0, np.int64)
    rank = min(n, len(margins)) - 1
    indices = np.flatnonzero(
        margins <= min(np.partition(margins, rank)[rank], is_utf8_start_byte - 1)
    )
    return np.sort(indices[np.argsort(margins[indices], kind="stable")[:n]])


def with_pieces(docs: DataFrame, model: PieceModel, n_best: int = N_BEST) -> DataFrame:
    """Add the best segmentation's ``ids`` and ``score``, and the next best as ``alternatives``.

    A score is the sum of the pieces' log probabilities. Up to ``n_best - 1`` alternatives are
    returned, best first. They differ from ``ids`` in only a few words, so each is stored as
    ``edits`` for `alternative_ids` to apply. Tie-breaking is deterministic regardless of batching.
    ``round_trip`` indicates whether decoding the ids reproduces the original text exactly.

    Rows are encoded independently, regardless of id. Null or empty text has no ids and scores 0.
    """
    if n_best < 1:
        raise ValueError(f"at least one segmentation is needed, not {n_best}")
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: list[bytes]) -> list[tuple]:
        rows = model_bc.value.encode(texts, n_best)
        decoded = model_bc.value.decode(
            pa.array([ids for ids, *_ in rows], pa.list_(pa.int32()))
        )
        matches_input = pc.equal(decoded.cast(pa.binary()), pa.array(texts)).to_pylist()
        return [
            (*row, round_trip)
            for row, round_trip in zip(rows, matches_input, strict=True)
        ]

    return with_text_results(docs, encode, _ENCODED_SCHEMA)


def alternative_ids(ids: Column, alternative: Column) -> Column:
    """Reconstruct the token ids of one element of ``alternatives`` by applying its edits."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["n_replaced"] + 1, F.size(acc))
        return F.concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(alternative["edits"]), ids, apply_edit)


def with_decoded(
    df: DataFrame, model: PieceModel, ids: Column | str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the token ids.

    The result is the original text after the model's normalisation; as in SentencePiece, U+2581
    decodes to a space. Control, null and unknown ids are skipped, invalid UTF-8 sequences become
    U+FFFD, and a null list decodes to null.
    """
    ship_package(df.sparkSession)
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield model_bc.value.decode(batch.slice(start, _DECODE_BATCH_SIZE))

    return df.withColumn("decoded", decode(ids))
