"""Deobfuscate identifiers while tracking the source offset of every character.

Text passes through a chain of transducers. Each rewrites some spans and records its edits, so a
span of the final text can be mapped back, stage by stage, to the source text.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Maps lower-case Cyrillic and Greek letters, and punctuation, to their ASCII look-alikes.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw")),
    **dict(zip("αβεζηικμνορτυχ", "abezhikmvoptux")),
    **dict.fromkeys("‐‑‒–—−", "-"),
    **dict.fromkeys("·․∙。・", "."),
}
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# Unaccented German, French and Spanish digit words, plus alternative names for digits and symbols.
_FOREIGN_DIGITS = (
    "null eins zwei drei vier funf sechs sieben acht neun",
    "zero un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_FOREIGN_SIGNS = {"arobase": "at", "arroba": "at", "punkt": "dot", "punto": "dot"}
_ENGLISH_TRANSLATIONS = {
    **{
        word: english
        for words in _FOREIGN_DIGITS
        for word, english in zip(words.split(), _DIGIT_WORDS)
    },
    **{"oh": "zero", "zwo": "two", "fuenf": "five", "mas": "plus"},
}
# Letters used as digit look-alikes within a number.
_LETTER_DIGITS = str.maketrans("oil", "011")
_REPEAT_WORDS = {None: 1, "double": 2, "triple": 3}
_SIGN_WORDS = {
    "at": "@",
    "dot": ".",
    "point": ".",
    "dash": "-",
    "underscore": "_",
    "plus": "+",
}
# Common and reserved top-level domains that are not also everyday English words.
_TOP_LEVEL_DOMAINS = (
    "ai au biz br ca ch cn co com de dev edu es eu example fr gov info invalid io jp mil net nl "
    "org pl ru se test uk"
).split()


class Edit(NamedTuple):
    """Maps a span of a transducer's output to the input span it replaced."""

    start: int
    stop: int
    source_start: int
    source_stop: int


class Transducer(NamedTuple):
    """Replaces matches of ``pattern``. ``cue`` is a cheap prefilter: text without it is skipped."""

    cue: re.Pattern
    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        if not self.cue.search(text):
            return text, []
        parts, edits, read_pos, write_pos = [], [], 0, 0
        for match in self.pattern.finditer(text):
            replacement = self.output(match)
            if replacement == match[0]:
                continue
            start = write_pos + match.start() - read_pos
            parts += text[read_pos : match.start()], replacement
            read_pos = match.end()
            write_pos = start + len(replacement)
            edits.append(Edit(start, write_pos, *match.span()))
        return "".join([*parts, text[read_pos:]]), edits


class NormalisedText(NamedTuple):
    """Deobfuscated text and the edits applied at each stage."""

    text: str
    stages: list[list[Edit]]

    def source_span(self, start: int, stop: int) -> tuple[int, int]:
        """Map the non-empty span ``[start, stop)`` back to the source text."""
        for edits in reversed(self.stages):
            start = _get_source_span(edits, start)[0]
            stop = _get_source_span(edits, stop - 1)[1]
        return start, stop


def _get_source_span(edits: list[Edit], pos: int) -> tuple[int, int]:
    """Return the span of a stage's input that produced the output character at ``pos``."""
    n_before = bisect_right(edits, pos, key=lambda edit: edit.start)
    edit = edits[n_before - 1] if n_before else Edit(0, 0, 0, 0)
    if pos < edit.stop:
        return edit.source_start, edit.source_stop
    pos += edit.source_stop - edit.stop
    return pos, pos + 1


class _AsciiFoldingTable(dict):
    """A table for `str.translate` that folds each character to one lower-case ASCII look-alike."""

    def __missing__(self, point: int) -> int:
        character = chr(point)
        if character.isdecimal():
            folded = str(int(character))
        else:
            decomposed = unicodedata.normalize("NFKD", character).lower()
            folded = "".join(
                char for char in decomposed if not unicodedata.combining(char)
            )
            folded = _HOMOGLYPHS.get(folded, folded)
        self[point] = ord(folded) if len(folded) == 1 and folded.isascii() else point
        return self[point]


def _decode_html_entity(match: re.Match) -> str:
    return html.unescape(match[0]).translate(_ASCII_FOLDING_TABLE)


def _decode_spelled_digit(match: re.Match) -> str:
    return str(_DIGIT_WORDS.index(match["digit"])) * _REPEAT_WORDS[match["repeat"]]


def _translate_to_english(match: re.Match) -> str:
    return re.sub(
        "[a-z]+", lambda word: _ENGLISH_TRANSLATIONS.get(word[0], word[0]), match[0]
    )


def _replace_bare_at(match: re.Match) -> str:
    """Replace "at" with "@" only in email-like contexts, because the word is so common."""
    local_part = match.string[max(0, match.start() - 64) : match.start()].rpartition(
        " "
    )[2]
    is_obfuscated = "@" in match[0] or re.search("[^a-z0-9.-]", match["domain"])
    return (
        "@"
        if is_obfuscated or re.search("[a-z][._+0-9]+[a-z0-9]", local_part)
        else match[0]
    )


def _compile_transducer(
    cue: str, pattern: str, output: Callable[[re.Match], str]
) -> Transducer:
    return Transducer(re.compile(cue), re.compile(pattern), output)


# Soft hyphens, combining accents, zero-width and direction marks, keycaps and variation selectors.
_INVISIBLE = r"[\u00ad\u0300-\u036f\u200b-\u200f\u202a-\u202e\u2060-\u2064\u20e3\ufe00-\ufe0f\ufeff]"
_LIGATURE = r"[\ufb00-\ufb06]"
# HTML character references, which web pages often use to hide email addresses from crawlers.
_HTML_ENTITY = r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|lowbar|nbsp|shy);"
_DIGIT = "|".join(_DIGIT_WORDS)
_NEXT_DIGIT = rf"(?:(?:double|triple) )?(?:{_DIGIT})\b"
# Many of these are also common words, so a spelled-out number requires at least four in a row.
_NUMBER_WORD = rf"(?:{'|'.join([*_ENGLISH_TRANSLATIONS, *_DIGIT_WORDS])})\b"
_SPELLED_NUMBER = rf"\b{_NUMBER_WORD}(?:(?: dot| point|,)?[ -]{_NUMBER_WORD}){{3,}}+"
# Look-alike letters must share a group with a digit, or form a whole group between digit groups.
_LETTERED_NUMBER = (
    r"(?<![a-z0-9])[oil]*+[0-9][0-9oil]*+(?![a-z])"
    r"|(?<=[0-9][.-])[oil]++(?=[.-][0-9])|(?<=[0-9] )[oil]{4}(?= [0-9])"
)
_SPACED_OUT = (
    r"(?<![a-z0-9])[a-z0-9] (?:[a-z0-9._+-] ){1,63}+@(?:(?: [.-])? [a-z0-9]\b){3,}+"
)
_OPEN, _CLOSE = r" ?[\[({<] ?", r" ?[\])}>] ?"
_ANY_DOT = rf"(?:\.| \. | dot |_dot_|{_OPEN}(?:dot|\.){_CLOSE})"
_DOMAIN = (
    rf"(?:[a-z0-9-]{{1,63}}+{_ANY_DOT}){{1,8}}(?:{'|'.join(_TOP_LEVEL_DOMAINS)})\b"
)

_ASCII_FOLDING_TABLE = _AsciiFoldingTable()
_TRANSDUCERS = (
    _compile_transducer("&", _HTML_ENTITY, _decode_html_entity),
    _compile_transducer(_INVISIBLE, f"{_INVISIBLE}+", lambda match: ""),
    _compile_transducer(
        _LIGATURE, _LIGATURE, lambda match: unicodedata.normalize("NFKC", match[0])
    ),
    _compile_transducer(" @ ", _SPACED_OUT, lambda match: match[0].replace(" ", "")),
    _compile_transducer(
        "[0-9](?:[ .-]?[oil]|(?<=[oil].))",
        _LETTERED_NUMBER,
        lambda match: match[0].translate(_LETTER_DIGITS),
    ),
    _compile_transducer(
        "|".join(_FOREIGN_SIGNS),
        rf"\b(?:{'|'.join(_FOREIGN_SIGNS)})\b",
        lambda match: _FOREIGN_SIGNS[match[0]],
    ),
    _compile_transducer("", _SPELLED_NUMBER, _translate_to_english),
    _compile_transducer("%40", rf"%40(?={_DOMAIN})", lambda match: "@"),
    _compile_transducer("", rf" (?:at|@) (?=(?P<domain>{_DOMAIN}))", _replace_bare_at),
    _compile_transducer(
        r"[\[({<]",
        rf"{_OPEN}({'|'.join(_SIGN_WORDS)}|[@.]){_CLOSE}",
        lambda match: _SIGN_WORDS.get(match[1], match[1]),
    ),
    _compile_transducer("", "_(at|dot)_", lambda match: _SIGN_WORDS[match[1]]),
    _compile_transducer(
        "",
        rf"\b(?:(?P<repeat>double|triple) )?(?P<digit>{_DIGIT})\b(?:,?[ -](?={_NEXT_DIGIT}))?",
        _decode_spelled_digit,
    ),
    _compile_transducer(
        "",
        " (dot|point(?= [0-9])|dash|underscore) ",
        lambda match: _SIGN_WORDS[match[1]],
    ),
    _compile_transducer("", r" \. ", lambda match: "."),
    _compile_transducer("plus", r"\bplus (?=[0-9(])", lambda match: "+"),
)


def normalise(text: str) -> NormalisedText:
    """Fold case, accents and homoglyphs; strip invisible marks; decode digit and symbol words."""
    text = text.translate(_ASCII_FOLDING_TABLE)
    stages = []
    for transducer in _TRANSDUCERS:
        text, edits = transducer.apply(text)
        if edits:
            stages.append(edits)
    return NormalisedText(text, stages)
