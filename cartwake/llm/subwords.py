"""Subword ids from a `tokenizers` file, for batches of whole texts.

A byte-level tokenizer never lets a token cross from a word into the white space or the punctuation after it. So
texts are cut into *fragments* at such places, and the tokenizer sees each distinct fragment only once. The ids are
the same as for the whole text, at a fraction of the cost. Other kinds of tokenizer get the whole texts.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cartwake.llm.arrays import Ragged, positions

DEFAULT_FILE = "byte_bpe_50k.json"
REMEMBERED_BYTES = 2**24

_FRAGMENTS_PER_CALL = 30
_TEXTS_PER_CALL = 256
_IDS = pa.list_(pa.uint32())

# The tokenizer's pattern never splits a fragment like this, so running it can be skipped, which halves the cost.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ſА-я]+$"

# Byte-level tokens write a space as `Ġ`. A vocabulary that was learned under that pattern has no token like this.
_TOKEN_ACROSS_WORDS = re.compile("[A-Za-z]Ġ|.Ġ[A-Za-z]")

# Bits in the kind of a byte. A text may be cut between a byte that `_ENDS_...` and one that `_FOLLOWS_...` alike.
_ENDS_WORD = _FOLLOWS_WORD = 1
_ENDS_LETTERS = _FOLLOWS_LETTERS = 2
_ASCII_SPACE = b" \t\n\r"
_PUNCTUATION = b'!"#$%&()*,-./:;?'
_LAST_BYTES_OF_SPACES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_BEFORE_CUT = bytes(
    _ENDS_WORD * (byte not in _LAST_BYTES_OF_SPACES)
    + _ENDS_LETTERS * bytes([byte]).isalpha()
    for byte in range(256)
)
_AFTER_CUT = bytes(
    _FOLLOWS_WORD * (byte in _ASCII_SPACE) + _FOLLOWS_LETTERS * (byte in _PUNCTUATION)
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer in a form that travels to tasks. `token_bytes` is None unless its texts may be cut into fragments."""

    definition: str
    size: int
    token_bytes: np.ndarray | None

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a `tokenizers` JSON file, by default `DEFAULT_FILE` in the folder that `TOKENIZER_DIR` names."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        settings = json.loads(file.read_bytes()) | {"truncation": None, "padding": None}
        definition = json.dumps(settings)
        splitter = settings["pre_tokenizer"] or {}
        ids = Tokenizer.from_str(definition).get_vocab()
        size = max(ids.values()) + 1
        added = settings["added_tokens"]
        can_cut = (
            settings["normalizer"] is None
            and splitter.items()
            >= {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }.items()
            and all(_is_split_safe(token) for token in added)
            and not any(map(_TOKEN_ACROSS_WORDS.search, ids))
        )
        token_bytes = np.bincount(list(ids.values()), list(map(len, ids)), size).astype(
            np.int64
        )
        return cls(definition, size, token_bytes if can_cut else None)


def _is_split_safe(added_token: dict) -> bool:
    """Whether a special token is safe from cuts, cannot lie in a plain word, and has a byte per character."""
    content = added_token["content"]
    takes_context = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    may_be_cut = set(content.encode()) & set(_ASCII_SPACE + _PUNCTUATION)
    return content.isascii() and not (takes_context or may_be_cut or content.isalpha())


def _classify_bytes(content: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(content.tobytes().translate(table), np.uint8)


def _encode_whole_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.Array:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return pa.array(
        [
            encoding.ids
            for some in batched(texts, _TEXTS_PER_CALL)
            for encoding in encode(list(some))
        ],
        _IDS,
    )


@lru_cache(maxsize=1)
def _get_cached_tokenizers(definition: str) -> tuple[Tokenizer, Tokenizer]:
    """The tokenizer, and one for plain words. A worker keeps them, as a dropped one doesn't free all its memory."""
    # A task has one core, whatever the machine has.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    for_words = Tokenizer(tokenizer.model)
    for_words.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer, for_words


class Encoder:
    """A task's tokenizer. It remembers the ids of up to `REMEMBERED_BYTES` of fragments."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer, self._word_tokenizer = _get_cached_tokenizers(
            vocabulary.definition
        )
        self._token_bytes = vocabulary.token_bytes
        self.forget()

    def forget(self) -> None:
        """Start over, for when the next texts will not repeat the last ones."""
        self._known, self._known_ids = pa.array([], pa.string()), pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of each text, without any that the tokenizer would add around it."""
        if self._token_bytes is None:
            return Ragged.of_lists(
                _encode_whole_texts(self._tokenizer, texts.to_pylist())
            )
        content = Ragged.of_bytes(texts)
        is_cut = np.zeros(len(content.values) + 1, bool)
        is_cut[1:-1] = _classify_bytes(
            content.values[:-1], _BEFORE_CUT
        ) & _classify_bytes(content.values[1:], _AFTER_CUT)
        is_cut[content.offsets] = True
        cuts = np.flatnonzero(is_cut)
        fragments = Ragged(content.values, cuts).to_binaries().dictionary_encode()
        ids = Ragged.of_lists(
            self._of_distinct(fragments.dictionary.cast(pa.string())).take(
                fragments.indices
            )
        )
        return Ragged(ids.values, ids.offsets[cuts.searchsorted(content.offsets)])

    def _of_distinct(self, fragments: pa.Array) -> pa.Array:
        if self._known.nbytes > REMEMBERED_BYTES:
            self.forget()
        places = positions(fragments, self._known).copy()
        content = Ragged.of_bytes(fragments)
        firsts = content.values[content.offsets[:-1]]
        lasts = content.values[content.offsets[1:] - 1]
        can_chain = (
            _classify_bytes(lasts, _BEFORE_CUT)
            & _classify_bytes(firsts, _AFTER_CUT)
            & _ENDS_WORD
            > 0
        )
        is_plain_word = np.asarray(pc.match_substring_regex(fragments, _PLAIN_WORD))
        fastest_first = (
            (is_plain_word, partial(self._chained, self._word_tokenizer)),
            (can_chain, partial(self._chained, self._tokenizer)),
            (True, partial(_encode_whole_texts, self._tokenizer)),
        )
        for is_suited, encode in fastest_first:
            is_new = (places < 0) & is_suited
            new = fragments.filter(pa.array(is_new))
            places[is_new] = len(self._known) + np.arange(len(new))
            self._known = pa.concat_arrays([self._known, new])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, encode(new.to_numpy(zero_copy_only=False))]
            )
        return self._known_ids.take(places)

    def _chained(self, tokenizer: Tokenizer, fragments: Sequence[str]) -> pa.Array:
        """Fragments that would be cut apart again are encoded many to a text, and told apart by their bytes."""
        chains = ["".join(some) for some in batched(fragments, _FRAGMENTS_PER_CALL)]
        ids = np.asarray(pc.list_flatten(_encode_whole_texts(tokenizer, chains)))
        token_starts = Ragged.of_lengths(ids, self._token_bytes[ids]).offsets
        fragment_starts = Ragged.of_bytes(pa.array(fragments, pa.string())).offsets
        return Ragged(ids, token_starts.searchsorted(fragment_starts)).to_lists()
