"""Personal data in whole texts: exact patterns, and a conditional random field for the rest.

Mail addresses, network addresses, card and phone numbers have a fixed form and are found by
pattern.  Secrets, account numbers and names do not: there a linear-chain conditional random field
over the shapes of neighbouring words decides.  It is trained from a small labelled table and
decoded with Viterbi, many documents at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from olapkit.llm.common import map_text
from olapkit.llm.sequences import viterbi

KINDS = ["email", "ip", "card", "phone"]
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

TAGS = ["none", "account", "person", "secret"]
WORD = re.compile(r"\S+")
HEX = re.compile(r"(?=.*[0-9])(?=.*[a-f])[0-9a-f]{20,}")
EDGES = "\"'`.,;:!?()[]{}<>#$%&*|"
CODE = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/=-]{16,}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])\S{6,15}")
BANK = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
#: Words that announce what follows; they keep their own shape.
TITLES = {"mr", "mrs", "ms", "dr", "prof"}
CUES = {"token", "key", "secret", "password", "passwd", "account", "iban", "customer", "name", "named", "is", "my",
        "called", "signed", "contact", "commit", "revision", "checksum", "hash", "build", "order", "="}
SHAPES = 300_000
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))

#: Sentences for training, made up: [kind words] marks a span, and a name in braces stands for a value.
SENTENCES = [
    "the file sets token = [secret {hex}] in plain text",
    "api key = [secret {hex}] was pushed by mistake",
    "secret = [secret {hex}] and more words follow here",
    "found [secret {hex}] between two ordinary lines",
    "export API_KEY= [secret {code}] before you start",
    "the api key is [secret {code}] and must not be shared",
    "key : [secret {code}] was found in the log",
    "use token [secret {code}] for the test server",
    "password = [secret {password}] is what the note said",
    "my password is [secret {password}] so please keep it",
    "login with password [secret {password}] and go on",
    "payment from account [account {long}] arrived late today",
    "and so the [account {long}] went on with it",
    "numbers such as [account {long}] stand alone in the text .",
    "customer account [account {long}] was closed",
    "send it to account [account {short}] before Friday",
    "the account is [account {short}] at the same bank",
    "pay to IBAN [account {bank}] by the end of May",
    "iban = [account {bank}] is on the invoice",
    "please write to Mr. [person {name}] about the meeting",
    "we met Dr. [person {name}] there and then left",
    "Mrs. [person {name}] called again . Then nothing happened",
    "Prof. [person {name}] wrote the report in two days",
    "we asked Mr. [person {last}] to come and left",
    "then Dr. [person {last}] was late again",
    "my name is [person {name}] and I live by the sea",
    "Hello , my name is [person {name}] .",
    "a man named [person {name}] came to the door",
    "the letter was signed [person {name}] in blue ink",
    "contact [person {name}] for all further questions",
    "commit {hex} changed two files and a test",
    "see commit {hex} for the reason",
    "the checksum {hex} did not match the file",
    "at revision {hex} of the tree all was well",
    "its hash is {hex} as printed below",
    "order {short} was sent to the same place",
    "build {short} took longer than the one before",
    "the old model {password} was sold in two shops",
]
#: Sentences without personal data.
PLAIN = [
    "The house was old and the garden had 12 trees in 3 rows",
    "In 2019 about 450 people came . Most of them left in May",
    "a token of thanks and the key to the door were on the table",
    "The account was clear and the name of the place is known",
    "My house is old and my key is small . This is Good News",
    "version 4.12 of the tool needs 16 files | each with 200 lines",
    "Order 66120 was sent . It cost 1,250.00 in all",
    "MANY WORDS!! IN CAPITALS!! SAY!! VERY LITTLE!!",
    "x = 5 and y = 7 give 12 while key = value stays as it is",
    "The And Of In . Et La De Les . Und Die Der . El Los Que",
    "the Free Public Notice applies . Every Single Word Has A Capital Here",
    "Und Und Und Und Und Und Und Und and then The The The The The The The",
    "Over.### There*** Was%%% Noise&&& Between$$$ The### Words***",
    "A Title In Capitals | Another One | And More",
    "It rained . Paris Was Wet . London Was Not | Rome Neither",
    "words### with%%% signs&&& after*** them$$$ are noise",
    "the password is lost and the secret is out . The key was called Old Faithful",
    "the wind is%%% cold.### Then*** it&&& rained.$$$ Over*** there%%% too",
    "they left in the rain. Nobody saw them. Later the sun came out, and all was well.",
    "and this is, of course. Things went on. Winter came, Spring followed",
    "His answer is The Same . What it is called Matters Little",
]
FIRST = ["Alder", "Rowan", "Hazel", "Linden", "Juniper", "Aspen", "Laurel", "Sorrel"]
LAST = ["Finch", "Pike", "Wren", "Crane", "Heron", "Marten", "Stoat"]
#: How often each sentence is used, with other values each time.
TIMES = 8


def made_up(kind: str, seed: str) -> str:
    """A value of a kind, the same for equal seeds."""
    digest = hashlib.sha256(f"{kind} {seed}".encode())
    number, digits = int(digest.hexdigest(), 16), str(int(digest.hexdigest(), 16))
    letters = base64.b64encode(digest.digest(), b"-_").decode()
    return {"hex": digest.hexdigest()[:32 + 8 * (number % 3)], "code": f"a1{letters[:18 + number % 20]}",
            "password": FIRST[number % len(FIRST)].lower() + digits[:2 + number % 4],
            "long": digits[:12 + number % 8], "short": digits[:7 + number % 4],
            "bank": f"XK{digits[:2]}{LAST[number % len(LAST)][:4].upper()}{digits[2:14]}",
            "last": LAST[number % len(LAST)], "name": f"{FIRST[number % len(FIRST)]} {LAST[number % len(LAST)]}"}[kind]


def examples() -> list[str]:
    """All sentences for training, filled in; every other time the full stops follow their word directly."""
    filled = [re.sub(r"\{(\w+)\}", lambda m: made_up(m[1], f"{sentence} {time}"), sentence)
              for time in range(TIMES) for sentence in SENTENCES + PLAIN]
    return [s if i % 2 else s.replace(" .", ".") for i, s in enumerate(filled)]


def labelled_examples(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``sentence``, ``position``, ``word`` and ``tag``."""
    return label(spark, examples())


def label(spark: SparkSession, sentences: list[str]) -> DataFrame:
    """A training table from sentences in which [kind words] marks a span."""
    rows = []
    for number, sentence in enumerate(sentences):
        tag, position = "none", 0
        for word in sentence.split():
            if word[0] == "[":
                tag = word[1:]
                continue
            rows.append((number, position, word.removesuffix("]"), tag))
            position += 1
            if word[-1] == "]":
                tag = "none"
    return spark.createDataFrame(rows, "sentence int, position int, word string, tag string")


@dataclass
class Field:
    """Scores of each tag by the shapes of the two words before it, its own and the next, and of tag pairs.
    The last shape stands for all unknown ones."""
    shapes: dict[str, int]
    weights: np.ndarray
    transition: np.ndarray


def shape(word: str) -> str:
    """Outline of a word: letters and digits as runs, long digit runs with their length."""
    core = word.strip(EDGES) or word[:1]
    if core in CUES or core.lower() in CUES:
        return core.lower()
    if core.istitle() and core.lower() in TITLES:
        return "title"
    if HEX.fullmatch(core):
        return "hex"
    if core.isdigit() and core.isascii():
        return "long number" if 12 <= len(core) <= 19 else "short number" if 7 <= len(core) < 12 else "number"
    if BANK.fullmatch(core):
        return "bank"
    if CODE.fullmatch(core):
        return "code"
    if MIXED.fullmatch(core):
        return "mixed"
    kinds = "".join("9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "-"
                    for c in core[:64])
    end = "." if word[-1] in ".!?" else ""
    return re.sub(r"(.)\1+", r"\1", kinds)[:8] + end


def neighbours(shapes: np.ndarray, lengths: np.ndarray, edge: int) -> list[np.ndarray]:
    """Shapes two before, before, at and after each word; ``edge`` beyond a text's ends."""
    ends = np.cumsum(lengths)
    starts = (ends - lengths)[lengths > 0]
    ahead, after = np.roll(shapes, 1), np.roll(shapes, -1)
    ahead[starts] = edge
    after[ends[lengths > 0] - 1] = edge
    further = np.roll(ahead, 1)
    further[starts] = edge
    return [further, ahead, shapes, after]


def train(labelled: DataFrame, steps: int = 300, rate: float = 0.5, decay: float = 0.002) -> Field:
    """Fit the field by gradient ascent on the likelihood of the labelled sentences.

    The table (sentence, position, word, tag) is a small one, labelled by hand, and is read
    whole.  Rows with a null are left out."""
    rows = labelled.select("sentence", "position", "word", "tag").dropna().orderBy("sentence", "position").toPandas()
    known = {s: i for i, s in enumerate(sorted(set(map(shape, rows["word"]))))}
    edge, k = len(known), len(TAGS)
    shapes = np.array([known[shape(w)] for w in rows["word"]], np.int64)
    tags = np.array([TAGS.index(t) for t in rows["tag"]], np.int64)
    _, lengths = np.unique(rows["sentence"], return_counts=True)
    around = neighbours(shapes, lengths, edge)
    weights, transition = np.zeros((4, len(known) + 2, k)), np.zeros((k, k))
    ends, truth = np.cumsum(lengths), np.eye(k)[tags]
    inner = np.setdiff1d(np.arange(len(tags)), ends - lengths)
    pairs = np.zeros((k, k))
    np.add.at(pairs, (tags[inner - 1], tags[inner]), 1)
    for _ in range(steps if len(tags) else 0):
        scores = sum(w[a] for w, a in zip(weights, around))
        chance, expected = marginals(scores, lengths, transition)
        for w, a in zip(weights, around):
            slope = np.zeros_like(w)
            np.add.at(slope, a, truth - chance)
            w += rate * (slope / len(lengths) - decay * w)
        transition += rate * ((pairs - expected) / len(lengths) - decay * transition)
    weights[2, -1, 0] = weights[2, :-1, 0].max(initial=0)
    return Field(known, weights, transition)


def marginals(scores: np.ndarray, lengths: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag at each word, and expected number of each pair of tags, for all
    sentences at once: row by sentence, column by position."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    here = np.zeros((len(lengths), max(lengths, default=0), len(transition)))
    here[row, column] = np.exp(scores - scores.max(1, keepdims=True))
    forward, backward, step = here.copy(), np.ones_like(here), np.exp(transition)
    expected = np.zeros_like(transition)
    for t in range(1, here.shape[1]):
        inside = lengths > t
        forward[inside, t] *= forward[inside, t - 1] @ step
        forward[inside, t] /= forward[inside, t].sum(1, keepdims=True)
    for t in range(here.shape[1] - 1, 0, -1):
        inside = lengths > t
        ahead = here[inside, t] * backward[inside, t]
        pair = forward[inside, t - 1][:, :, None] * step * ahead[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        back = ahead @ step.T
        backward[inside, t - 1] = back / back.sum(1, keepdims=True)
    both = (forward * backward)[row, column]
    return both / both.sum(1, keepdims=True), expected


def luhn(digits: str) -> bool:
    """Whether the last digit is the card number's check digit."""
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(d * 2 - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def patterns(text: str) -> list[tuple[str, int, int]]:
    """Data of fixed form: the leftmost matches of each kind that do not overlap."""
    found, last = [], 0
    if "@" in text:
        for m in MAIL_DOMAIN.finditer(text):
            start = last + len(text[last:m.start()].rstrip(MAIL_NAME))
            if start < m.start():
                found.append(("email", start, last := m.end()))
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


class Shapes(dict):
    """Number of each word's shape, worked out when first looked up."""

    def __init__(self, known: dict[str, int]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> int:
        self[word] = number = self.known.get(shape(word), len(self.known) + 1)
        return number


def tagged(texts: list[str], field: Field, shapes: Shapes) -> list[list[tuple[str, int, int]]]:
    """Spans that the field finds, without the punctuation around them."""
    words = [t.split() for t in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    numbers = np.fromiter((shapes[w] for own in words for w in own), np.int64, int(lengths.sum()))
    around = neighbours(numbers, lengths, len(field.shapes))
    scores = sum(w[a] for w, a in zip(field.weights.astype(np.float32), around))
    tags = viterbi(scores, lengths, field.transition)
    found, ends = [[] for _ in texts], np.cumsum(lengths)
    marked = np.nonzero(tags)[0]
    for i in np.unique(np.searchsorted(ends, marked, "right")):
        own = tags[ends[i] - lengths[i]:ends[i]]
        at = [m.span() for m in WORD.finditer(texts[i])]
        cuts = np.nonzero(np.diff(np.concatenate([[0], own, [0]])))[0]
        for a, b in zip(cuts, cuts[1:]):
            if own[a]:
                start, end = at[a][0], at[b - 1][1]
                piece = texts[i][start:end]
                start += len(piece) - len(piece.lstrip(EDGES))
                end -= len(piece) - len(piece.rstrip(EDGES))
                if start < end:
                    found[i].append((TAGS[own[a]], start, end))
    return found


def find_personal_data(docs: DataFrame, field: Field, keep: list[str], text_column: str = "text") -> DataFrame:
    """Add ``personal``: kind, start and end (code points, end exclusive) of all personal data.

    Pattern kinds come first (email, ip, card, phone), then account, person and secret, each by
    position.  What the field finds is added where no pattern has matched.  Null and empty texts
    hold nothing."""
    cache: list[Shapes] = []

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        if not cache or len(cache[0]) > SHAPES:
            cache[:] = [Shapes(field.shapes)]
        texts = [t or "" for t in batch[text_column].to_pylist()]
        spans = []
        for text, more in zip(texts, tagged(texts, field, cache[0])):
            own = patterns(text)
            own += sorted(s for s in more if not any(a < s[2] and s[1] < b for _, a, b in own))
            spans.append([{"kind": kind, "start": a, "end": b} for kind, a, b in own])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array(spans, kind)]

    return map_text(docs, run, [StructField("personal", SPANS)], keep, text_column)
