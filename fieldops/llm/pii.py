"""Personal data in texts: e-mail and IP addresses, card and phone numbers, plain or disguised.

Plain identifiers are found in the text as it is. For disguised ones a chain of rewriting steps turns
look-alike letters, spelled digits and "at"/"dot" words into what they stand for and keeps, for every
character, the place it came from, so spans found afterwards refer to the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain
from string import punctuation

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.common import join_spans, per_text
from fieldops.llm.top_domains import TOP_DOMAINS

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does; saying so keeps long runs from being tried at each digit.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters and the Latin ones they look like.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТУХЅІЈаеорсухѕіјԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧοιν", "ABEKMHOPCTYXSIJaeopcyxsijdqwhABEZHIKMNOPTYXoiv"))
# Digits by name in English, German, French and Spanish.
DIGIT_NAMES = [
    ("zero", "oh", "null", "zéro", "cero"),
    ("one", "eins", "un", "uno"),
    ("two", "zwei", "zwo", "deux", "dos"),
    ("three", "drei", "trois", "tres"),
    ("four", "vier", "quatre", "cuatro"),
    ("five", "fünf", "cinq", "cinco"),
    ("six", "sechs", "seis"),
    ("seven", "sieben", "sept", "siete"),
    ("eight", "acht", "huit", "ocho"),
    ("nine", "neun", "neuf", "nueve"),
]
DIGITS = {name: str(digit) for digit, names in enumerate(DIGIT_NAMES) for name in names}
# "At the dot in the corner" names no domain, though "in" is a top domain; after such words only the usual ones count.
USUAL_TOPS = frozenset("com org net edu gov info io co eu de fr es uk us ch at it nl".split())
ARTICLES = frozenset("the a an this that each every".split())


def _plain_characters() -> dict[int, str]:
    """Single characters and the ASCII character each stands for: compatibility forms, digits, dashes, spaces."""
    table = {ord(k): v for k, v in LOOK_ALIKES.items()}
    for code in chain(range(0xA0, 0x3100), range(0xFE00, 0x10000), range(0x1D400, 0x1D800)):
        char = chr(code)
        plain = unicodedata.normalize("NFKC", char)
        if unicodedata.category(char) == "Nd":
            plain = str(unicodedata.digit(char))
        elif unicodedata.category(char) == "Pd":
            plain = "-"
        if code not in table and len(plain) == 1 and plain.isascii():
            table[code] = plain
    return table


PLAIN = _plain_characters()
INVISIBLE = r"\u00ad\u200b-\u200f\u2060\ufeff"
NAMED_AT, NAMED_DOT = "at|arroba|ät", "dot|punkt|punto|point"
AT_WORDS, DOT_WORDS = frozenset(NAMED_AT.split("|")), frozenset(NAMED_DOT.split("|"))
ATOM = re.compile(r"(?i)[a-z0-9]+|ät")
MAIL_WORDS = re.compile(r"(?i)\b(?:e-?mails?|mail|mailto|contact|reach|write|courriel|contacter|kontakt|correo|contacto)\b")
NAME = "|".join(sorted(DIGITS, key=len, reverse=True))
SPELLED = re.compile(rf"(?i)(?:\bplus[\s,-]+)?\b(?:{NAME})(?:[\s,-]+(?:{NAME}|[0-9]))" + r"{6,}\b")


def names_mailbox(before: str) -> bool:
    """Whether the text before a spelled "at" ends like a mailbox or speaks of mail."""
    box = re.search(r"[A-Za-z0-9._%+-]*$", before)[0]
    named = re.search(r"[A-Za-z]", box) and re.search(r"[0-9._]", box.strip("."))
    return bool(named or MAIL_WORDS.search(before[: len(before) - len(box)]))


def spelled_signs(text: str) -> Iterator[tuple[int, int, str]]:
    """`(start, end, sign)` of "at" and "dot" in words between the parts of an address.

    One walk from the right finds, for every word, whether a domain starts there: parts joined by hyphens and dots,
    with a top domain after the last dot. An "at" counts if that domain has its last dot in words, or if what stands
    before it looks like a mailbox. Time grows in proportion to the text.
    """
    atoms = [(match.start(), match.end(), match.group().lower()) for match in ATOM.finditer(text)]
    if not any(word in AT_WORDS or word in DOT_WORDS for _, _, word in atoms):
        return
    gaps = [text[a[1] : b[0]] for a, b in zip(atoms, atoms[1:])] + ["", ""]
    apart = [bool(gap) and not gap.strip(" _-") for gap in gaps]
    written, spelled, usual = 1, 2, 4  # how the last dot of a domain stands, and whether its top domain is a usual one
    domain = [0] * (len(atoms) + 2)
    for i in range(len(atoms) - 2, -1, -1):
        if gaps[i] == "." or (apart[i] and not gaps[i].strip("-")):
            domain[i] |= domain[i + 1]
        for dotted, following, kind in (
            (gaps[i] == ".", i + 1, written),
            (apart[i] and atoms[i + 1][2] in DOT_WORDS and apart[i + 1], i + 2, spelled),
        ):
            if dotted:
                _, end, word = atoms[following]
                domain[i] |= domain[following]
                if word in TOP_DOMAINS and not re.match(r"\w", text[end : end + 1]):
                    domain[i] |= kind | (usual if word in USUAL_TOPS and kind == spelled else 0)
    at, before = 0, ""
    for i in range(1, len(atoms) - 1):
        start, end = atoms[i - 1][1], atoms[i + 1][0]
        if start < at or not (apart[i - 1] and apart[i]):
            continue
        sign = "." if atoms[i][2] in DOT_WORDS else ""
        if atoms[i][2] in AT_WORDS and domain[i + 1]:
            sure = domain[i + 1] & usual or (domain[i + 1] & spelled and atoms[i + 1][2] not in ARTICLES)
            sign = "@" if sure or names_mailbox((before + text[max(at, start - 64) : start])[-64:]) else ""
        if sign:
            before = (before + text[max(at, start - 64) : start])[-64:] + sign
            at = end
            yield start, end, sign


def digits_of(match: re.Match) -> str:
    return "".join("+" if w == "plus" else DIGITS.get(w, w) for w in re.split(r"[\s,-]+", match.group().lower()))


def each(pattern: str, put: str | Callable[[re.Match], str]) -> Callable[[str], Iterator[tuple[int, int, str]]]:
    """A rewriting step that puts a text, or a function of the match, for every match of a pattern."""
    compiled = re.compile(pattern)
    return lambda text: ((*match.span(), put if isinstance(put, str) else put(match)) for match in compiled.finditer(text))


# Steps in order; each yields what to replace in the text that the steps before it left.
REWRITES = [
    each(f"[{INVISIBLE}]+", ""),
    each(rf"(?i)(?<!\s)\s*[\[({{<]\s*(?:{NAMED_AT}|@)\s*[\])}}>]\s*|&#0*64;|&#x40;|&commat;", "@"),
    each(rf"(?i)(?<!\s)\s*[\[({{<]\s*(?:{NAMED_DOT}|\.)\s*[\])}}>]\s*|&#0*46;|&#x2e;|&period;", "."),
    spelled_signs,
    each(SPELLED.pattern, digits_of),
]
ODD = frozenset(chr(code) for code in PLAIN) - set("ªº¹²³\xa0") | set("\xad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff")
NAMED = re.compile(rf"(?i)[ _-](?:{NAMED_DOT})[ _-]")
WRITTEN = re.compile(r"[a-z0-9]\.[a-z]{2}")  # in lower case
AT = re.compile(rf"[ _-](?:{NAMED_AT})[ _-]")
LONGEST_DOMAIN = 253
BRACKETED = re.compile(rf"(?i)[\[({{<]\s*(?:{NAMED_AT}|{NAMED_DOT}|[@.])\s*[\])}}>]")
COUNTED = frozenset(DIGITS) | frozenset("0123456789")
SIGNS = punctuation + "«»‹›“”„‘’‚¿¡…"  # that can stand around words


def is_disguised(text: str) -> bool:
    """Whether the text holds anything that the rewriting steps act on; most texts don't and are left alone."""
    lower = text.lower()
    if (not text.isascii() and not ODD.isdisjoint(text)) or BRACKETED.search(text) or "&#" in text:
        return True
    if "&commat" in lower or "&period" in lower:
        return True
    if any(name in lower for name in NAMED_DOT.split("|")) and NAMED.search(text):
        return True
    if any(AT.search(lower, max(0, dot.start() - LONGEST_DOMAIN), dot.end()) for dot in WRITTEN.finditer(lower)):
        return True
    words = [word.strip(SIGNS) for word in lower.replace(",", " ").replace("-", " ").split()]
    return b"\1" * 6 in bytes(map(COUNTED.__contains__, words))


def find_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """`(kind, start, end)` of identifiers as they stand, leftmost and not overlapping within a kind."""
    last = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield "email", start, last
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.group().split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12 and is_card(match.group()):
            yield "card", *match.span()
    for match in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match.group())) <= 15:
            yield "phone", *match.span()


def is_card(number: str) -> bool:
    """12 to 19 digits whose Luhn sum divides by ten."""
    digits = [int(char) for char in number if char.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def undisguise(text: str) -> tuple[str, list[int], list[int]]:
    """The text with disguises undone, and the start and end in `text` of what each character stands for."""
    plain = text.translate(PLAIN)
    starts, ends = list(range(len(text))), list(range(1, len(text) + 1))
    for step in REWRITES:
        pieces, new_starts, new_ends, at = [], [], [], 0
        for start, end, new in step(plain):
            pieces += plain[at:start], new
            new_starts += starts[at:start] + [starts[start]] * len(new)
            new_ends += ends[at:start] + [ends[end - 1]] * len(new)
            at = end
        if at:
            plain = "".join(pieces) + plain[at:]
            starts, ends = new_starts + starts[at:], new_ends + ends[at:]
    return plain, starts, ends


def find_disguised(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans in `text` of disguised identifiers that no known span of the same kind covers."""
    if not is_disguised(text):
        return []
    plain, starts, ends = undisguise(text)
    found = [(kind, starts[start], ends[end - 1], plain[start:end]) for kind, start, end in find_plain(plain)]
    cards = {(start, end) for kind, start, end, _ in found if kind == "card"}
    for match in SPELLED.finditer(text.translate(PLAIN)):  # spelled numbers are phones even without a plus
        digits = len(re.findall(rf"(?i){NAME}|[0-9]", match.group()))
        if digits <= 15 and match.span() not in cards:
            found.append(("phone", *match.span(), ""))
    spans = {(kind, start, end) for kind, start, end, new in found if text[start:end] != new}
    plain_ones = {kind: sorted((a, b) for k, a, b in known if k == kind) for kind in KINDS}

    def covered(kind: str, start: int, end: int) -> bool:
        before = bisect_right(plain_ones[kind], (start, len(text)))  # these don't overlap, so only the last can cover
        return before > 0 and end <= plain_ones[kind][before - 1][1]

    return [span for span in spans if not covered(*span)]


def scan(text: bytes) -> tuple:
    text = text.decode("utf-8", "replace")
    plain = list(find_plain(text))
    counts = [sum(kind == k for k, _, _ in plain) for kind in KINDS]
    order = [(start, KINDS.index(kind), end, kind) for kind, start, end in plain]
    more = [(start, KINDS.index(kind), end, kind) for kind, start, end in find_disguised(text, plain)]
    return (*counts, join_spans(order), join_spans(order + more))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, counts of plain identifiers, `plain_spans`, and `spans` with disguised ones too.

    Spans are `kind:start:end` in characters of the original text, end exclusive, comma-joined by start.
    Null and empty texts have none; repeated rows are reported each.
    """
    find = per_text(scan, **{f"n_{kind}": "bigint" for kind in KINDS}, plain_spans="string", spans="string")
    return docs.select(F.col(id_column), find(F.col(text_column)).alias("found")).select(id_column, "found.*")
