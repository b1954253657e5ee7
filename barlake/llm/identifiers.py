"""Find personal data in texts, also where it is disguised.

Identifiers are found in the text as it is first. Then transducers normalise the
text: lookalike characters become the ASCII ones that they stand for, invisible ones
go, digits spelled as words become digits, and disguises of "@" and "." such as
"(at)" or "dot" become the signs. They note every stretch whose length they change,
so what is found in the normalised text is mapped back to the characters of the
source that it was written with.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Characters of an e-mail's local part, and the domain that follows its "@".
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is read from its first digit on, which keeps long runs of digits cheap.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Lookalikes of the ASCII characters in identifiers, by the character they stand for.
LOOKALIKES = {
    "a": "аɑα", "c": "сϲ", "d": "ԁ", "e": "еҽ", "g": "ɡ", "h": "һ", "i": "іιı", "j": "ј", "k": "κ", "l": "ӏ", "m": "м",
    "n": "ո", "o": "оοօ", "p": "рρ", "q": "ԛ", "s": "ѕ", "t": "т", "u": "υս", "v": "νѵ", "w": "ԝ", "x": "хχ", "y": "уγ",
    "A": "АΑ", "B": "ВΒ", "C": "СϹ", "E": "ЕΕ", "H": "НΗ", "I": "ІΙ", "J": "Ј", "K": "КΚ", "M": "МΜ", "N": "Ν",
    "O": "ОΟ", "P": "РΡ", "S": "Ѕ", "T": "ТΤ", "X": "ХΧ", "Y": "УΥ", "Z": "Ζ",
    "-": "‐‑‒–—−﹣", ".": "․。﹒｡", "@": "﹫", " ": "\xa0\u2002\u2003\u2007\u2009\u202f\u3000",
}
#: First digits of other scripts: Arabic, Persian, Devanagari, Bengali, Thai, bold,
#: double-struck, sans-serif, bold sans-serif and monospace.
ZEROS = (0x660, 0x6F0, 0x966, 0x9E6, 0xE50, 0x1D7CE, 0x1D7D8, 0x1D7E2, 0x1D7EC, 0x1D7F6)
PLAIN = {ord(other): plain for plain, others in LOOKALIKES.items() for other in others}
PLAIN |= {zero + n: str(n) for zero in ZEROS for n in range(10)}
PLAIN |= {code + 0xFEE0: chr(code) for code in range(0x21, 0x7F)}  # full-width forms
LOOKALIKE = re.compile("[" + "".join(map(chr, PLAIN)) + "]")

# The digits from 0 to 9 in English, German, French and Spanish.
SPELLED = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
SIGNS = {word: str(n) for words in SPELLED for n, word in enumerate(words.split())}
DIGITS = tuple(SIGNS)
SIGNS |= dict.fromkeys(("dot", "punkt", "point", "punto"), ".") | {"plus": "+", "más": "+"}
DIGIT, DOT, AT = "(?:" + "|".join(DIGITS) + ")", "(?:dot|punkt|point|punto)", "(?:at|arobase|arroba|klammeraffe)"
# How the end of a domain is said. "point de" and "punto es" are ordinary words.
SAID = (
    " dot (?:com|org|net|edu|gov|info|io|eu|de|fr|es|uk|us|ch)\\b",
    " punkt (?:com|org|net|info|eu|de|ch)\\b",
    " point (?:com|org|net|info|eu|fr|ch)\\b",
    " punto (?:com|org|net|info|eu)\\b",
)


def _spelled(found: str) -> str:
    return "".join(SIGNS[word] for word in re.findall(r"\w+", found))


class Tape:
    """A text written from another one, with the stretches that changed their length:
    where each starts and ends here, and where it did in the source."""

    def __init__(self) -> None:
        self.text = ""
        self.starts: list[int] = []
        self.edits: list[tuple[int, int, int]] = []

    def _place(self, at: int, end: bool) -> int:
        """Where the character at this place starts or ends in the source."""
        i = bisect_right(self.starts, at) - 1
        if i < 0:
            return at + end
        here, start, stop = self.edits[i]
        return (stop if end else start) if at < here else stop + at - here + end

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self._place(start, False), self._place(end - 1, True)


class Transducer:
    """Rewrites every stretch of a lower-case text that a rule reads. All rules are one
    automaton that passes over the text once; of several that fit, the first counts."""

    def __init__(self, *rules: tuple[str, str | Callable[[str], str]]):
        self.automaton = re.compile("|".join(f"({pattern})" for pattern, _ in rules))
        self.written = [output for _, output in rules]

    def run(self, text: str) -> Tape:
        tape, out, at, size = Tape(), [], 0, 0
        for found in self.automaton.finditer(text):
            output = self.written[found.lastindex - 1]
            new = output if isinstance(output, str) else output(found[0])
            size += found.start() - at
            out += (text[at : found.start()], new)
            tape.starts.append(size)
            size, at = size + len(new), found.end()
            tape.edits.append((size, found.start(), at))
        tape.text = "".join((*out, text[at:])) if out else text
        return tape


INVISIBLE = "\xad\u200b\u200c\u200d\u200e\u200f\u2060\u2061\u2062\u2063\u2064\ufeff"
OPEN, CLOSED = r"[(\[{<]", r"[)\]}>]"
UNMASK = Transducer(
    (f"[{INVISIBLE}]+", ""),
    (f" ?{OPEN} ?(?:{AT}|@) ?{CLOSED} ?", "@"),
    (rf" ?{OPEN} ?(?:{DOT}|\.) ?{CLOSED} ?", "."),
    (rf"\b(?:(?:plus|más) )?{DIGIT}(?:[ ,-]{{1,2}}(?:{DOT} )?{DIGIT}){{2,}}\b", _spelled),
    (rf"(?<=\w) {AT} (?!(?:the|an?|this|that) )(?=[a-z0-9-]+ ?{OPEN}? ?{DOT}\b)", "@"),
    (rf"(?<=\w)(?=(?: {DOT} [a-z0-9-]+)*?(?:{'|'.join(SAID)})) {DOT} ", "."),
)
# What any disguise contains. Each way starts with a plain character, which makes the
# search fast, so that texts without disguises need not pass through the transducer.
HINT = re.compile(
    "|".join(
        (
            *INVISIBLE,
            *SAID,
            *(rf"\{c} ?(?:{AT}|{DOT}|[@.]) ?{CLOSED}" for c in "([{<"),
            *(f"{before}{word}[ ,-]{{1,2}}(?:{DOT} )?{DIGIT}\\b" for before in " -" for word in DIGITS),
        )
    )
)


def normalised(text: str) -> Tape:
    """The text in lower case as it would be written without disguises."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    if not low.isascii():
        try:
            low.encode("latin-1")
            low = low.replace("\xa0", " ")
        except UnicodeEncodeError:
            low = low.translate(PLAIN).lower() if LOOKALIKE.search(low) else low
    if HINT.search(low):
        return UNMASK.run(low)
    tape = Tape()
    tape.text = low
    return tape


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each "@" outwards, so that long runs of letters cost nothing."""
    last, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        if domain:
            while start > last and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                last = domain.end()
                yield start, last
        at = text.find("@", at + 1)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifiers written plainly, as (kind, start, end), by kind and place. Those of
    one kind do not overlap."""
    for start, end in _emails(text):
        yield "email", start, end
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in found[0].split(".")):
            yield "ip", *found.span()
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *found.span()
    for found in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, found[0])) <= 15:
            yield "phone", *found.span()


def identifiers(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all identifiers, by kind and place.

    A disguised one is left out where it overlaps a plain one of its kind."""
    plain = list(scan(text))
    found, tape = [(*span, False) for span in plain], normalised(text)
    low = text.lower()
    if tape.text != low:
        ends = {kind: [end for k, _, end in plain if k == kind] for kind in KINDS}
        starts = {kind: [start for k, start, _ in plain if k == kind] for kind in KINDS}
        for kind, a, b in scan(tape.text):
            start, end = tape.source(a, b)
            free = bisect_right(ends[kind], start) == bisect_left(starts[kind], end)
            if free and text[start:end].lower() != tape.text[a:b]:
                found.append((kind, start, end, True))
        found.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
    return found


def personal_data(text: str = "text") -> Column:
    """The identifiers in the text of this column, as an array of (kind, start, end,
    disguised). Places count characters from 0, ``end`` is exclusive. Null and empty
    texts have none."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
    names = kind.names

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, disguised: boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            spans = ([dict(zip(names, span)) for span in identifiers(text.as_py() or "")] for text in batch)
            yield pa.array(spans, pa.list_(kind))

    return find(F.col(text))


def masked(text: str, spans: str) -> Column:
    """The text with every identifier of ``spans`` replaced by its kind in brackets.
    Of overlapping ones, the first is replaced whole and the others as far as they go on."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.when(span["end"] > done["at"], F.concat(done["done"], gap, F.lit("["), span["kind"], F.lit("]"))).otherwise(done["done"])
        return F.struct(new.alias("done"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["done"], F.substring(F.col(text), done["at"] + 1, F.length(text)))
    return F.aggregate(in_order, start, step, rest)
