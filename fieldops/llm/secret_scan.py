"""Secrets in texts: known patterns, and more found by a linear-chain conditional random field.

The field tags the pieces of each candidate string and the words around it as begin, inside or outside
of a secret. It learns from the matches of the known patterns in the corpus itself, and from made-up passwords
after words that announce one. So it finds secrets that no pattern describes but that look alike or stand in like places.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.common import join_spans, once_per_worker, per_text

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

# Candidates are the tokens, up to white space or quotes, that follow a word for a secret, and elsewhere runs of at least
# 12 usual characters with a digit. Pieces of them and of the text around them are words or single signs.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
CUE = re.compile(
    r"(?i:passwor[dt]|passwd|passphrase|passcode|kennwort|contraseña|mot de passe|secret|token|credentials?|bearer"
    r"|(?:api|access|private|auth)[_ -]?key|pwd|(?<![a-z])pass(?![a-z]))[A-Za-z0-9_-]*"
)
CUE_PARTS = ("pass", "secret", "token", "key", "pwd", "credential", "bearer", "kennwort", "contrase")  # each cue holds one
TOKEN = re.compile(r"""[\s"'`:=]*([^\s"'`]+)""")
TOKENS = 3  # so many after a word for a secret
PIECE = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9\s]")
OUTSIDE, BEGIN, INSIDE = range(3)
BUCKETS = 1 << 14
BEFORE, AFTER = 60, 20  # characters of context


def find_known(text: str) -> Iterator[tuple[str, int, int, int]]:
    """`(kind, start, end, start of the secret itself)`, leftmost and not overlapping within a kind."""
    for match in ASSIGN.finditer(text):
        if len(match[1]) >= 12:
            yield "assign", *match.span(), match.start(1)
    for match in ACCESS.finditer(text):
        if len(match.group()) >= 18:
            yield "access", *match.span(), match.start()
    for match in HEX.finditer(text):
        yield "hex", *match.span(), match.start()


class Overlaps:
    """Spans that can be asked in logarithmic time where they first touch another span."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        ordered = sorted(spans)
        self.starts = [start for start, _ in ordered]
        self.reach = list(accumulate((end for _, end in ordered), max))

    def first(self, start: int, end: int) -> int | None:
        """The first place in `start` to `end` that one of the spans holds, or None."""
        before = bisect_right(self.starts, start)
        if before and self.reach[before - 1] > start:
            return start
        return self.starts[before] if before < len(self.starts) and self.starts[before] < end else None


def candidates(text: str) -> list[tuple[int, int]]:
    announced: list[tuple[int, int]] = []
    lower = text.lower()
    for cue in CUE.finditer(text) if any(part in lower for part in CUE_PARTS) else ():
        at = cue.end()
        for _ in range(TOKENS):
            token = TOKEN.match(text, at)
            if not token or "\n\n" in text[at : token.start(1)]:
                break
            at = token.end()
            end = token.start(1) + len(token[1].rstrip(".,;:)]}>"))
            if end - token.start(1) >= 4 and (not announced or announced[-1][1] <= token.start(1)):
                announced.append((token.start(1), end))
    found, i = list(announced), 0
    for match in RUN.finditer(text):
        while i < len(announced) and announced[i][1] <= match.start():
            i += 1
        if (i == len(announced) or match.end() <= announced[i][0]) and any(char in match.group() for char in "0123456789"):
            found.append(match.span())
    return sorted(found)


def announcement(before: str, token: str) -> tuple[str, str]:
    """How a word for a secret leads to the token (`-` without one), and that with the make-up of the token."""
    cue = None
    for cue in CUE.finditer(before):
        pass
    if not cue:
        return "-", "-"
    link = re.sub(r"[^\s\w:=\"'`]+", "", before[cue.end() :])
    link = re.sub(r"\w+", "w", link.replace("'", '"').replace("`", '"')).replace(" ", "")[-3:]
    kinds = (
        any(map(str.isdigit, token)),
        any(map(str.isupper, token[1:])) and any(map(str.islower, token)),
        any(char in "!@#$%^&*?+~" for char in token),
        any(char in "()[]{}<>.,/" for char in token),
        len(token) >= 8,
    )
    return link, link + "".join("01"[kind] for kind in kinds)


def observe(text: str, start: int, end: int, signs: int) -> tuple[list[tuple[int, int]], list[bool], list[list[int]]]:
    """Pieces around a candidate: their spans, whether they lie in it, and the feature buckets of each.

    Features are the shape of a piece, its neighbours, what announces the candidate and `signs`, how much the
    file looks like code.
    """
    low = max(0, start - BEFORE)
    link, make_up = announcement(text[low:start], text[start:end])
    spans = [(low + m.start(), low + m.end()) for m in PIECE.finditer(text[low : end + AFTER])]
    pieces = [text[a:b] for a, b in spans]
    words = [piece.lower() if len(piece) < 12 and not any(map(str.isdigit, piece)) else "#" for piece in pieces]
    words = ["^", "^", *words, "$"]
    rows = []
    inside = [start <= a and b <= end for a, b in spans]
    for i, piece in enumerate(pieces):
        kinds = "".join("0" if c.isdigit() else "A" if c.isupper() else "a" for c in piece)
        switches = min(sum(map(str.__ne__, kinds, kinds[1:])), 6) // 2  # random strings change kind often
        size = sum(len(piece) >= limit for limit in (4, 10, 16, 32))
        names = (
            f"k{switches}",
            f"k{switches}l{size}",
            f"w{words[i + 2]}",
            f"p{words[i + 1]}",
            f"p{words[i]} {words[i + 1]}",
            f"n{words[i + 3]}",
            f"f{signs}k{switches}",
            f"c{link}" if inside[i] else "c",
            f"m{make_up}" if inside[i] else "m",
        )
        rows.append([crc32(name.encode()) % BUCKETS for name in names])
    return spans, inside, rows


def code_signs(text: str) -> int:
    """The share of signs typical for code and settings, in four steps."""
    share = sum(map(text.count, "={};")) / (len(text) + 1)
    return (share > 0.001) + (share > 0.005) + (share > 0.02)


def allowed(inside_run: list[bool]) -> np.ndarray:
    """Penalties per piece and tag: secrets lie within the candidate."""
    barred = np.zeros((len(inside_run), 3))
    barred[~np.array(inside_run, bool), BEGIN:] = -1e9
    return barred


STEPS = np.array([[0.0, 0.0, -1e9], [0.0, -1e9, 0.0], [0.0, -1e9, 0.0]])  # inside follows begin or inside only


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis=axis))


def train(rows: list[tuple[list[bool], list[list[int]], list[int]]], passes: int = 5, rate: float = 0.3, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Emission and transition weights that maximise the likelihood of the tags, by Adagrad."""
    emit, step = np.zeros((BUCKETS, 3)), np.zeros((3, 3))
    emit_sum, step_sum = np.full((BUCKETS, 3), 1e-8), np.full((3, 3), 1e-8)
    for _ in range(passes):
        for inside_run, buckets, tags in rows:
            at, n = np.array(buckets), len(tags)
            scores = emit[at].sum(axis=1) + allowed(inside_run)
            moves = step + STEPS
            forward, backward = scores.copy(), np.zeros((n, 3))
            forward[0, INSIDE] = -1e9
            for i in range(1, n):
                forward[i] += log_sum(forward[i - 1][:, None] + moves, 0)
            for i in range(n - 2, -1, -1):
                backward[i] = log_sum(moves + scores[i + 1] + backward[i + 1], 1)
            total = log_sum(forward[-1], 0)
            error = -np.exp(forward + backward - total)
            error[np.arange(n), tags] += 1
            pairs = forward[:-1, :, None] + moves + (scores[1:] + backward[1:])[:, None, :] - total
            step_error = -np.exp(pairs).sum(axis=0)
            np.add.at(step_error, (tags[:-1], tags[1:]), 1)
            gradient = np.repeat(error[:, None], at.shape[1], axis=1) - decay * emit[at]
            np.add.at(emit_sum, at, gradient**2)
            np.add.at(emit, at, rate * gradient / np.sqrt(emit_sum[at]))
            step_sum += step_error**2
            step += rate * step_error / np.sqrt(step_sum)
    return emit, step


def decode(inside_run: list[bool], buckets: list[list[int]], emit: np.ndarray, step: np.ndarray) -> list[int]:
    """The most likely tags (Viterbi)."""
    scores = emit[np.array(buckets)].sum(axis=1) + allowed(inside_run)
    best, back = scores[0] + [0, 0, -1e9], []
    for row in scores[1:]:
        paths = best[:, None] + step + STEPS
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + row
    tags = [int(best.argmax())]
    for choice in reversed(back):
        tags.append(int(choice[tags[-1]]))
    return tags[::-1]


def find_learned(text: str, known: list[tuple[str, int, int, int]], emit: np.ndarray, step: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans the field tags as secrets, except those that overlap a known one."""
    signs, taken = None, Overlaps((a, b) for _, a, b, _ in known)
    for start, end in candidates(text):
        if taken.first(start, end) is not None:
            continue
        signs = code_signs(text) if signs is None else signs
        spans, inside_run, buckets = observe(text, start, end, signs)
        found = [span for span, tag in zip(spans, decode(inside_run, buckets, emit, step)) if tag != OUTSIDE]
        if found:
            yield found[0][0], found[-1][1]


def examples(text: bytes) -> tuple[list[str], list[int], list[int], list[int], list[int]]:
    """Context of each candidate, its place there, code signs and where a known secret starts in it (or -1)."""
    text = text.decode("utf-8", "replace")
    spans = [span for span in candidates(text) if span[1] - span[0] <= 1000]
    if not spans:
        return [], [], [], [], []
    secrets = Overlaps((secret, end) for _, _, end, secret in find_known(text))
    signs, rows = code_signs(text), []
    for start, end in spans:
        low = max(0, start - BEFORE)
        begin = secrets.first(start, end)
        rows.append((text[low : end + AFTER], start - low, end - low, signs, -1 if begin is None else begin - low))
    return tuple(map(list, zip(*rows)))


def made_examples(number: int = 600) -> list[tuple[list[bool], list[list[int]], list[int]]]:
    """Invented passwords of many forms after words that announce them, and as many harmless words in such places."""
    pick, rows = random.Random(0), []
    harmless = ["short", "none", "null", "None", "string", "required", "value", "field", "reset", "manager", "expired", "garden", "must", "with", "your"]
    harmless += ["get_token()", "self.password", "os.environ", "config.secret", "<password>", "request.token", "String", "settings"]
    for i in range(number):
        cue = pick.choice(["password", "pwd", "passwd", "secret", "token", "api_key", "DB_PASS", "Passwort", "passphrase", "credentials"])
        quoted = pick.random() < 0.5
        signs = pick.choice(["", "!@#$%^&*?+-_"])
        if i % 2:
            link = pick.choice([' = "', '="', ': "', '": "', " = '"] if quoted else ["=", ": ", " = ", " is ", " for admin: ", " "])
            letters = string.ascii_lowercase if quoted and pick.random() < 0.3 else string.ascii_letters
            digits = string.digits * 2 if not quoted or pick.random() < 0.6 else ""
            value = "".join(pick.choices(letters + digits + signs * 2, k=pick.randint(6, 18)))
            value += pick.choice(digits) if digits else pick.choice(letters)
        else:
            link, value = pick.choice(["=", ": ", " = ", " is ", " ", " of the ", " for "]), pick.choice(harmless)
        before = pick.choice(["", "the ", "and then my ", "x = 1\n", "{ "]) + cue + link
        text = before + value + (link[-1] if i % 2 and quoted else "") + pick.choice(["", " and", "\n", " ok"])
        _, inside, buckets = observe(text, len(before), len(before) + len(value), pick.randrange(4))
        tags = [INSIDE if i % 2 and within else OUTSIDE for within in inside]
        if INSIDE in tags:
            tags[tags.index(INSIDE)] = BEGIN
        rows.append((inside, buckets, tags))
    return rows


def fit(docs: DataFrame, text_column: str = "text", max_rows: int = 2_000) -> tuple[np.ndarray, np.ndarray]:
    """Learn from at most `max_rows` candidates that known patterns match and as many that they don't.

    Both are the first distinct ones by a hash of their context, from all documents. Candidates over 1,000 characters
    teach nothing, nor do unmatched ones that look like secrets. Made-up passwords are learned from as well.
    """
    find = per_text(examples, text="array<string>", start="array<int>", end="array<int>", signs="array<int>", secret="array<int>")
    found = docs.select(find(F.col(text_column)).alias("c"))
    found = found.select(F.inline(F.arrays_zip("c.text", "c.start", "c.end", "c.signs", "c.secret")))
    found = found.toDF("text", "start", "end", "signs", "secret")
    # One row per context, so that a passage in many documents can't fill the sample.
    found = found.groupBy("text", "start", "end").agg(F.min("signs").alias("signs"), F.max("secret").alias("secret"))
    order = [F.xxhash64("text", "start"), F.col("text"), F.col("start")]
    known = found.where("secret >= 0").orderBy(*order).limit(max_rows)
    sample = known.union(found.where("secret < 0").orderBy(*order).limit(max_rows)).collect()
    rows = []
    for row in sorted(sample, key=lambda row: (crc32(row.text.encode()), row.start)):
        spans, inside_run, buckets = observe(row.text, row.start, row.end, row.signs)
        tags = [INSIDE if row.secret >= 0 and inside and a >= row.secret else OUTSIDE for (a, _), inside in zip(spans, inside_run)]
        if INSIDE in tags:
            tags[tags.index(INSIDE)] = BEGIN
        rows.append((inside_run, buckets, tags))
    made = made_examples()
    return train(without_doubtful(rows[::2], rows[1::2] + made) + without_doubtful(rows[1::2], rows[::2] + made) + made, passes=4)


def without_doubtful(rows: list[tuple], others: list[tuple]) -> list[tuple]:
    """`rows` without the unmatched candidates that a field trained on `others` takes for secrets.

    No pattern matches them, which doesn't make them harmless, so they are no counter-examples.
    """
    weights = train(others, passes=1)
    return [row for row in rows if BEGIN in row[2] or BEGIN not in decode(row[0], row[1], *weights)]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_rows: int = 2_000) -> DataFrame:
    """Per document: id, counts of known secrets, `known_spans`, and `spans` with learned ones too.

    Spans are `kind:start:end` in characters, end exclusive, comma-joined by start. Null and empty texts
    have none; repeated rows are reported each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, text_column, max_rows))
    model = once_per_worker(shared, lambda weights: weights)

    def scan(text: bytes) -> tuple:
        text = text.decode("utf-8", "replace")
        known = list(find_known(text))
        counts = [sum(kind == k for k, _, _, _ in known) for kind in KINDS[:3]]
        order = [(start, KINDS.index(kind), end, kind) for kind, start, end, _ in known]
        learned = [(start, KINDS.index("learned"), end, "learned") for start, end in find_learned(text, known, *model())]
        return (*counts, join_spans(order), join_spans(order + learned))

    find = per_text(scan, n_assign="bigint", n_access="bigint", n_hex="bigint", known_spans="string", spans="string")
    return docs.select(F.col(id_column), find(F.col(text_column)).alias("found")).select(id_column, "found.*")
