"""Vectorised implementation of the byte-level BPE pre-tokenizer's split pattern.

The pattern matches an English contraction; a run of letters, numbers or other symbols with an
optional leading space; or a run of whitespace, excluding its last character if more text follows.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_LETTER, _NUMBER, _SIGN, _SPACE, _UNSEEN = range(5)
# Contraction suffixes that the pattern matches after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PatternSplitter:
    """Splits UTF-8 bytes into pre-tokens, caching each character's class on first use."""

    def __init__(self) -> None:
        self._kinds = np.array(_classify_code_points(range(128)), np.int8)

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token boundaries, with one entry per byte and one for the end.

        Each offset in ``text_offsets`` starts a new text.
        """
        char_classes = self._byte_kinds(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_split = is_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

        last_spaces = np.flatnonzero(
            (char_classes == _SPACE) & is_split[1:] & ~is_boundary[1:]
        )
        is_split[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
        while (is_continuation_byte := (data[last_spaces] & 0xC0) == 0x80).any():
            last_spaces -= is_continuation_byte
        is_split[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, byte in enumerate(suffix, 1):
                starts = starts[~is_boundary[starts + offset]]
                starts = starts[data[starts + offset] == byte]
            is_split[starts + 1], is_split[starts + 1 + len(suffix)] = False, True
        return is_split

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(data & 0x7F)
        is_multibyte = data > 0x7F
        code_points = np.frombuffer(
            data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        pad_width = max(0, int(code_points.max(initial=0)) + 1 - len(self._kinds))
        self._kinds = np.pad(self._kinds, (0, pad_width), constant_values=_UNSEEN)
        unseen = np.unique(code_points[self._kinds[code_points] == _UNSEEN])
        self._kinds[unseen] = _classify_code_points(unseen.tolist())
        char_classes[is_multibyte] = self._kinds[code_points].repeat(
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        return char_classes


def _classify_code_points(code_points: range | list[int]) -> list[int]:
    """Classify code points by how ``tokenizers`` splits them, to match its Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
    return [
        next(
            (
                char_class
                for char_class in samples
                if len(split(samples[char_class] + chr(cp))) == 1
            ),
            _SPACE,
        )
        for cp in code_points
    ]
