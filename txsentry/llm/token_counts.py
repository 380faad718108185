"""Token counts of whole texts, huge ones encoded in overlapping chunks.

A text that fits a chunk is encoded whole. A longer one is encoded chunk by
chunk, each chunk repeating the end of the one before. Two neighbours are
spliced where both have a token boundary and no merge can cross it: a position
between two characters that never stand side by side in any vocabulary piece.
Merges on one side of such a position do not depend on the other side, so the
spliced tokens are those of the whole text. Where an overlap has no such
position, it is widened until it has one or reaches the end of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from txsentry.llm.arrow import text_slices

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
SPACE_PIECE = "▁"


class ChunkedCounter:
    """Counts the SentencePiece tokens of texts of any length, exactly.

    The model must be a BPE model that leaves the text as it is but for writing
    spaces as U+2581; others have no offsets to splice by and raise ``ValueError``.
    """

    def __init__(self, model_file: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        probe = " Åﬁ  x́ "
        if self.model.decode(self.model.encode(probe)) != probe:
            raise ValueError(f"{model_file} normalises texts; chunks cannot be spliced")
        self.chunk, self.overlap = chunk_chars, overlap_chars
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.joined = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def count(self, texts: list[str]) -> list[int]:
        counts = [0] * len(texts)
        short = [i for i, text in enumerate(texts) if len(text) <= self.chunk + self.overlap]
        for i, ids in zip(short, self.model.encode([texts[i] for i in short], num_threads=1)):
            counts[i] = len(ids)
        for i in set(range(len(texts))).difference(short):
            counts[i] = self.count_in_chunks(texts[i])
        return counts

    def count_in_chunks(self, text: str) -> int:
        total, spliced, start, stop = 0, 0, 0, self.chunk + self.overlap
        left = self._token_starts(text, start, stop)
        overlap = self.overlap
        while stop < len(text):
            begin, end = stop - overlap, stop + self.chunk
            right = self._token_starts(text, begin, end)
            splice = self._stable_boundary(text, left, right, max(begin, spliced), stop)
            if splice is None:
                stop, overlap = stop + overlap, 2 * overlap
                left = self._token_starts(text, start, stop)
                continue
            total += int(np.count_nonzero((left >= spliced) & (left < splice)))
            spliced, start, stop, left, overlap = splice, begin, end, right, self.overlap
        return total + int(np.count_nonzero(left >= spliced))

    def _token_starts(self, text: str, start: int, stop: int) -> np.ndarray:
        """Where the tokens of ``text[start:stop]`` begin, as positions in the text."""
        chunk = text[start:stop]
        pieces = self.model.encode(chunk, return_type="proto").pieces
        begins = np.fromiter((piece.begin for piece in pieces), np.int64, len(pieces))
        # The library counts bytes; a character begins at each byte that continues none.
        new_character = np.frombuffer(chunk.encode("utf-8"), np.uint8) & 0xC0 != 0x80
        return start + np.cumsum(new_character)[begins] - 1

    def _stable_boundary(self, text: str, left: np.ndarray, right: np.ndarray, after: int, before: int) -> int | None:
        """The first boundary that both encodings share strictly between the positions and that no merge crosses."""
        for at in np.intersect1d(left, right).tolist():
            if after < at < before and text[at - 1:at + 1].replace(" ", SPACE_PIECE) not in self.joined:
                return at
        return None


def token_counts(text: Column, model_file: str, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> Column:
    """A struct of ``n_bytes`` (UTF-8) and ``n_tokens`` for each whole text; NULL counts as empty.

    No begin, end or other special token is added; their strings inside a text are
    ordinary text, as the library has it. The model file must exist on every executor.
    """

    @F.arrow_udf("struct<n_bytes: bigint, n_tokens: bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = ChunkedCounter(model_file, chunk_chars, overlap_chars)
        for batch in batches:
            tokens = [n for part in text_slices(batch, 4 << 20) for n in counter.count(part.to_pylist())]
            n_bytes = pc.binary_length(pc.fill_null(batch, "")).cast(pa.int64())
            yield pa.StructArray.from_arrays([n_bytes, pa.array(tokens, pa.int64())], ["n_bytes", "n_tokens"])

    return count.asNondeterministic()(text)
