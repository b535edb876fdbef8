"""Per-text PII detection: rule-based seed matches, additional candidates, and their context and shape patterns.

Every scan runs in linear time in the length of the text, regardless of its content.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator

RULE_KINDS = ("email", "ip", "card", "phone", "secret")
CONTEXT_WORDS = 3
MIN_CANDIDATE_LENGTH = 6
NAME_WORDS = (2, 3)
# False-positive seeds produce bad patterns, so a quoted value counts as a secret only if it has high entropy.
MIN_SECRET_BITS_PER_CHARACTER = 3.5

# The placeholder for the identifier in a context pattern, and the prefix that marks a shape pattern.
MENTION_PLACEHOLDER = "_"
SHAPE_PREFIX = "shape:"

_CONTEXT_CHARS = 120
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET_PATTERN = re.compile(
    r"""(?i)(?:key|password|secret|token)["']? ?[=:] ?["']([\w+/=-]{16,}+)["']"""
)
# A word containing a digit or an @, including inner punctuation, or digit groups separated by spaces or parentheses.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w@.+/-])(?=\(?[\w.+/-]*?[0-9@])(?:\+|\((?=[0-9]+\)))?[\w@]+"
    r"(?:[.+/-][\w@]+|(?<=[0-9])[ ()]{1,2}[0-9]++(?![\w@]))*"
)
_UPPERCASE_PATTERN = f"[{''.join(filter(str.isupper, map(chr, range(0x2000))))}]"
_NAME_WORD_PATTERN = (
    rf"{_UPPERCASE_PATTERN}(?:[^\W\d_]|['’-](?={_UPPERCASE_PATTERN}))++(?![\w@])"
)
_NAME_SEQUENCE_PATTERN = re.compile(
    rf"(?<!\w)(?<!\w['’-]){_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})++"
)
_DIGIT_OR_AT_PATTERN = re.compile(r"[0-9@]")
_PREFILTER_PATTERN = re.compile(r"[0-9@=:]")
_CONTEXT_WORD_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+")
_ALPHANUMERIC_RUN_PATTERN = re.compile(r"[^\W_]+")
_LETTER_PATTERN = re.compile(r"[^\W\d_]")

Span = tuple[int, int, str | None]


def find_rule_spans(text: str) -> list[Span]:
    """Return the start, end and kind of each rule match. Per kind, matches are leftmost and do not overlap."""
    return [
        *_find_emails(text),
        *_find_valid_spans(_IP_PATTERN, text, "ip", _is_ip_address),
        *_find_valid_spans(_CARD_PATTERN, text, "card", _is_card_number),
        *_find_valid_spans(
            _PHONE_PATTERN,
            text,
            "phone",
            lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
        ),
        *(
            (*match.span(1), "secret")
            for match in _SECRET_PATTERN.finditer(text)
            if _looks_random(match[1])
        ),
    ]


def find_mentions(text: str | None, names: bool = False) -> list[dict]:
    """Return seeds and candidate identifiers, plus candidate names if ``names``. Candidates have a null ``kind``."""
    if not text or not (names or _PREFILTER_PATTERN.search(text)):
        return []
    spans = find_rule_spans(text)
    masked = replace_spans(text, spans, lambda start, end, _: "\n" * (end - start))
    if _DIGIT_OR_AT_PATTERN.search(masked):
        spans += [
            (*match.span(), None)
            for match in _CANDIDATE_PATTERN.finditer(masked)
            if _is_candidate(match[0])
        ]
    if names:
        spans += _find_candidate_names(masked)
    return [
        {
            "start": start,
            "end": end,
            "kind": kind,
            "value": text[start:end],
            "patterns": _extract_patterns(text, start, end),
        }
        for start, end, kind in spans
    ]


def replace_spans(
    text: str, spans: list[Span], replacement: Callable[[int, int, str], str]
) -> str:
    """Replace spans in a text. Overlapping spans are merged and take the kind of the earliest, then longest, span."""
    merged = []
    for start, end, kind in sorted(spans, key=lambda span: (span[0], -span[1])):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end, kind])
    parts, prev_end = [], 0
    for start, end, kind in merged:
        parts += [text[prev_end:start], replacement(start, end, kind)]
        prev_end = end
    return "".join([*parts, text[prev_end:]])


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each domain, since a forward search is quadratic in word length."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, domain.end(), "email"
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_candidate_names(text: str) -> Iterator[Span]:
    """Yield suffixes of each run of capitalized words, since the first word may be a title or start a sentence."""
    for run in _NAME_SEQUENCE_PATTERN.finditer(text):
        words = run[0].split(" ")
        for count in NAME_WORDS:
            if count <= len(words):
                yield run.end() - len(" ".join(words[-count:])), run.end(), None


def _find_valid_spans(
    pattern: re.Pattern, text: str, kind: str, is_valid: Callable[[str], bool]
) -> Iterator[Span]:
    return (
        (*match.span(), kind) for match in pattern.finditer(text) if is_valid(match[0])
    )


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


def _looks_random(value: str) -> bool:
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return entropy >= MIN_SECRET_BITS_PER_CHARACTER and any(map(str.isdigit, value))


def _is_candidate(value: str) -> bool:
    return (
        len(value) >= MIN_CANDIDATE_LENGTH
        and _DIGIT_OR_AT_PATTERN.search(value) is not None
    )


def _extract_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's context and shape patterns. Shapes of plain numbers and names are skipped as too generic."""
    before = _extract_context_words(text[max(start - _CONTEXT_CHARS, 0) : start])[
        -CONTEXT_WORDS:
    ]
    after = _extract_context_words(text[end : end + _CONTEXT_CHARS])[:CONTEXT_WORDS]
    patterns = [
        " ".join([*before[index:], MENTION_PLACEHOLDER]) for index in range(len(before))
    ]
    patterns += [
        " ".join([MENTION_PLACEHOLDER, *after[:count]])
        for count in range(2, len(after) + 1)
    ]
    if _LETTER_PATTERN.search(text, start, end) and _DIGIT_OR_AT_PATTERN.search(
        text, start, end
    ):
        patterns.append(
            SHAPE_PREFIX + _ALPHANUMERIC_RUN_PATTERN.sub(_run_shape, text[start:end])
        )
    return patterns


def _extract_context_words(text: str) -> list[str]:
    return [
        word.decode() for word in _CONTEXT_WORD_PATTERN.findall(text.encode().lower())
    ]


def _run_shape(run: re.Match) -> str:
    return (
        "a"
        if run[0].isalpha()
        else f"{'9' if run[0].isdigit() else 'x'}{{{len(run[0])}}}"
    )
