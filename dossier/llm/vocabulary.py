"""Byte-level BPE vocabulary: pre-tokenization, BPE merging, and decoding of token ids."""

import heapq
import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dossier.llm.arrays import (
    SPACE,
    Ragged,
    to_ragged_bytes,
    classify_utf8_bytes,
    sizes_to_offsets,
    ranges,
    shift_values,
)
from dossier.llm.hash_table import EMPTY_SLOT, build_table, find_slots

# Contraction suffixes that the byte-level pre-tokenizer keeps as a single word.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Words up to this length are merged in a vectorized batch; longer words are merged individually using a heap.
SHORT_WORD_BYTES = 24

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class Vocabulary(NamedTuple):
    """Array-backed BPE tokens and merge rules. ``merged`` maps each merge rank to the resulting token id.

    ``pairs`` is a hash table keyed by ``left << 32 | right``, with its values in ``ranks``. Empty slots have a
    sentinel rank greater than that of any merge.
    """

    token_bytes: np.ndarray
    token_offsets: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special_ids: dict[bytes, int]

    @property
    def size(self) -> int:
        """The number of token ids."""
        return len(self.token_offsets) - 1

    def split(self, texts: Ragged) -> Ragged:
        """Pre-tokenize the texts into one word per row, reusing the input byte buffer.

        A word is a special token, a contraction, or a run of letters, digits or other symbols with at most one leading
        space. Remaining whitespace also forms words, with its last character split off if non-whitespace follows.
        """
        data = texts.values
        boundaries = texts.offsets
        special_spans = self._special_spans(texts)
        char_classes = classify_utf8_bytes(data)
        is_boundary = np.zeros(len(data) + 3, np.bool_)
        is_boundary[boundaries] = is_boundary[special_spans.ravel()] = True
        starts = is_boundary.copy()
        starts[1 : len(data)] |= char_classes[1:] != char_classes[:-1]

        is_last_whitespace = (
            (char_classes == SPACE)
            & (shift_values(char_classes, 1) != SPACE)
            & ~is_boundary[1:-2]
        )
        is_prefix_space = is_last_whitespace & (data == ord(" "))
        starts[:-3] |= is_prefix_space
        starts[1:-2] &= ~is_prefix_space
        other_whitespace = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
        while len(
            continuations := np.flatnonzero(data[other_whitespace] & 0xC0 == 0x80)
        ):
            other_whitespace[continuations] -= 1
        starts[other_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & starts[:-3])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(contraction[1:], 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            starts[matches + 1], starts[matches + len(contraction)] = False, True
        starts[
            ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return Ragged(data, np.flatnonzero(starts))

    def _special_spans(self, texts: Ragged) -> np.ndarray:
        content, spans = texts.values.tobytes(), []
        if present := [token for token in self.special_ids if token in content]:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(present, key=len, reverse=True)))
            )
            bounds = texts.offsets.tolist()
            spans = [
                match.span()
                for text in zip(bounds, bounds[1:])
                for match in pattern.finditer(content, *text)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def merge(self, words: Ragged) -> Ragged:
        """Encode each word as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        ids = self.byte_ids[words.values]
        word_bytes = words.to_binary()
        is_regular = np.ones(words.height, np.bool_)
        for token, special_id in self.special_ids.items():
            for row in np.flatnonzero(pc.equal(word_bytes, token)):
                ids[words.offsets[row] : words.offsets[row + 1]] = [special_id] + [
                    -1
                ] * (len(token) - 1)
                is_regular[row] = False
        if len(
            long_rows := np.flatnonzero(is_regular & (words.sizes > SHORT_WORD_BYTES))
        ):
            pair_ranks = dict(
                zip(
                    *(
                        column[self.pairs != EMPTY_SLOT].tolist()
                        for column in (self.pairs, self.ranks)
                    )
                )
            )
            for row in long_rows:
                self._merge_alone(
                    ids[words.offsets[row] : words.offsets[row + 1]], pair_ranks
                )
        is_short = is_regular & (words.sizes <= SHORT_WORD_BYTES) & (words.sizes > 1)
        self._merge_together(ids, words.offsets[:-1][is_short], words.sizes[is_short])
        return Ragged(ids.astype(np.int32), words.offsets).keep(ids >= 0)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.ranks[find_slots(self.pairs, left << 32 | right)]

    def _merge_together(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge a batch of words in place, one pair per word per step. The right id of a merged pair is set to -1."""
        sentinel_rank = len(self.merged)
        next_pos = np.arange(1, len(ids) + 2)
        prev_pos = np.arange(-1, len(ids))
        next_pos[starts + sizes - 1] = prev_pos[starts] = -1
        # Candidates are packed as rank << 32 | position, so the minimum within a word is its next merge.
        candidates = np.full(len(ids), sentinel_rank << 32)
        changed = ranges(starts, sizes - 1)
        while len(starts):
            candidates[changed] = (
                self._rank(ids[changed], ids[next_pos[changed]]) << 32 | changed
            )
            best = np.minimum.reduceat(
                candidates[ranges(starts, sizes)], sizes_to_offsets(sizes)[:-1]
            )
            can_merge = best < sentinel_rank << 32
            starts = starts[can_merge]
            sizes = sizes[can_merge]
            left = best[can_merge] & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], ids[right] = self.merged[best[can_merge] >> 32], -1
            candidates[left] = candidates[right] = sentinel_rank << 32
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate(
                [prev_pos[left][prev_pos[left] >= 0], left[next_pos[left] >= 0]]
            )

    def _merge_alone(self, ids: np.ndarray, pair_ranks: dict[int, int]) -> None:
        """Merge one word in place in O(n log n). A heap entry is skipped as stale if either of its ids has changed."""
        tokens, candidates = [*ids.tolist(), -1], []
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))

        def push_candidate(left: int, right: int) -> None:
            if (rank := pair_ranks.get(tokens[left] << 32 | tokens[right])) is not None:
                heapq.heappush(candidates, (rank, left, tokens[left], tokens[right]))

        for pos in range(len(ids) - 1):
            push_candidate(pos, pos + 1)
        while candidates:
            rank, pos, *pair = heapq.heappop(candidates)
            if [tokens[pos], tokens[right_pos := next_pos[pos]]] == pair:
                tokens[pos], tokens[right_pos] = self.merged.item(rank), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos], pos)
                push_candidate(pos, next_pos[pos])
        ids[:] = tokens[:-1]

    def spell(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        if not (is_known := (ids.values >= 0) & (ids.values < self.size)).all():
            ids = ids.keep(is_known)
        tokens = to_ragged_bytes(
            Ragged(self.token_bytes, self.token_offsets).to_binary().take(ids.values)
        )
        texts = Ragged(tokens.values, tokens.offsets[ids.offsets]).to_binary()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def parse_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Parse a ``tokenizers`` tokenizer from JSON. Raises ValueError unless it is a plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens", [])
    if (
        (
            model.get("type"),
            pretokenizer.get("type"),
            pretokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pretokenizer.get("add_prefix_space")
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added
        )
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer, a prefix space or further options is supported."
        )

    char_to_byte = _byte_alphabet()
    vocab = model["vocab"]
    special_ids = {token["content"].encode(): token["id"] for token in added}
    regular_tokens = {
        token_id: token
        for token, token_id in vocab.items()
        if char_to_byte.keys() >= set(token)
    }
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token_id, token in regular_tokens.items()
    }
    id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
    tokens = to_ragged_bytes(
        pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
    )
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    pair_ranks = {
        vocab[left] << 32 | vocab[right]: rank
        for rank, (left, right) in enumerate(merges)
    }
    byte_ids = np.array(
        [vocab[character] for character in sorted(char_to_byte, key=char_to_byte.get)]
    )
    merged = np.array([vocab[left + right] for left, right in merges], np.int64)
    pairs = build_table(pair_ranks)
    ranks = [pair_ranks.get(pair, len(merges)) for pair in pairs]
    return Vocabulary(
        *tokens, byte_ids, np.array(pairs), np.array(ranks), merged, special_ids
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes represent themselves; the rest use code points from U+0100."""
    visible = {
        chr(byte): byte
        for byte in range(256)
        if chr(byte).isprintable() and byte != ord(" ")
    }
    remapped = [byte for byte in range(256) if chr(byte) not in visible]
    return visible | {chr(256 + index): byte for index, byte in enumerate(remapped)}
