"""Small input tables covering edge cases. All texts, typos and malformed lines are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

import numpy as np

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

LEXICON = {
    **dict.fromkeys(
        "the a i is are was be of to and they he were could have one day go not".split(),
        900,
    ),
    **dict.fromkeys(
        "bike bikes ride rode road hill wheel lake boat boats fish water café".split(),
        50,
    ),
    **dict.fromkeys("cat bat hat cart über".split(), 7),
    "cot": 8,
}
GRAMMAR_RULES = [
    (30, " +,", ","),
    (10, " {2,}", " "),
    (20, "!{2,}", "!"),
    (40, r"\$ +", "$"),
    (50, " they (is|am) ", " they are "),
    (60, " could of ", " could have "),
    (65, "could have", r"could\have $1"),
    (70, r"\.{4,}", "..."),
    (80, "never.matches", ""),
    (-5, "^i ", "I "),
]
LEMMAS = {
    "bikes": "bike",
    "rode": "ride",
    "boats": "boat",
    "boat": "ship",
    "was": "be",
    "are": "art",
    "cat": "cat",
}
STOP_WORDS = ["the", "the", "A", "I", "be", "are", "of", "to", "and", "don't", "They"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\u00a0",
    "null",
    "42 -- 17 !!!",
    "bike",
    "Don't e-mail 42 @CAPS1! Cafe\u0301 CAFÉ über",
    "@DR1 @DRAMA @person1 @CAPS12 @CAPS12 @CAPS012 x@NUM3y @@CITY1 @",
    "@NUM@CAPS1 z @CAPS@NUM1 @STATE\r @TIME\ny @MONEY😀 @DATE(1) @NUM",
    "i  could of ,  they is here!!! $  5..... bkie dat Caat crt",
    "a/b(c) [d] {e} back\\slash \"quoted,\" (*-word-*) ... 'tis o'clock-",
    "bike\u200bride bike\u2003ride bike\x1cride bike\x85ride bike\u2028ride\u3000bike\x0bride",
    "привет κόσμε 你好 𝒜bike bik𝒜 😀bike",
    "x" * 2000 + " bikke " + "ride " * 700,
    "\ufeffline one\r\nline two\r\n\n",
]


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    essays = _build_essays(rng)
    feature_rows, feature_labels = _build_archive()
    return {
        "essays": essays,
        "essay_lines": _build_essay_lines(essays),
        "new_essays": _build_new_essays(rng),
        "feature_rows": feature_rows,
        "feature_labels": feature_labels,
        "lexicon": list(LEXICON.items()),
        "grammar_rules": GRAMMAR_RULES,
        "lemmas": list(LEMMAS.items()),
        "stop_words": [(word,) for word in STOP_WORDS],
        "word_vectors": _build_word_vectors(),
        "score_log": _build_score_log(),
    }


def _generate_text(rng: random.Random) -> str:
    words = [
        *LEXICON,
        "bkie",
        "Rde",
        "wheeel",
        "zzz",
        "@CAPS1",
        "@PERSON2",
        "hill road",
        "hill road",
        ",",
        "!!",
    ]
    return " ".join(rng.choices(words, k=rng.randint(3, 60))) + "."


def _build_essays(rng: random.Random) -> list[tuple]:
    def sample_grade() -> int | None:
        return rng.choice([None, *range(8, 13), *range(8, 13)])

    rows = [
        (1, _generate_text(rng), sample_grade(), sample_grade(), sample_grade())
        for _ in range(70)
    ]
    rows += [(1, "the same bkie ride", 11, 11, 11)] * 25
    rows += [
        (topic, text, 3, 4, 12 - i % 3)
        for topic in (1, 2)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(3, _generate_text(rng), 5, 5, 7) for _ in range(11)]
    rows += [(4, _generate_text(rng), 1, None, None) for _ in range(3)]
    rows += [
        (5, "a lone essay", 2, 3, 2),
        (6, None, None, None, 1),
        (6, None, None, None, 2),
        (7, "", 1, 1, 0),
    ]
    rows += [
        (-8, "extreme grades", 2**31 - 1, -(2**31), grade)
        for grade in (2**31 - 1, -(2**31), 0)
    ]
    rng.shuffle(rows)
    ids = [-3, 0, 2**62, *range(10, 10 + 3 * len(rows), 3)]
    return [(essay_id, *row) for essay_id, row in zip(ids, rows)]


def _build_essay_lines(essays: list[tuple]) -> list[tuple]:
    def encode_line(*fields) -> bytes:
        return "\t".join(
            "" if field is None else str(field) for field in fields
        ).encode()

    unchanged, regraded, rewritten, ungraded = [row for row in essays if row[1] == 3][
        :4
    ]
    newly_graded = next(row for row in essays if row[1] == 4)
    null_text_essay = next(row for row in essays if row[1] == 6)
    header = b"essay_id\tessay_set\tessay\trater1_score\trater2_score\tdomain1_score"
    files = {
        ("a.tsv", 1): [
            header,
            b'9001\t1\t"\x93hi\x94 caf\xe9 \x81\x80\ttab ""quoted"" \\"\t1\t2\t3',
            b"9002\t1\tNA\t\t\t",
            b'"9003"\t"2"\t""\t""\t-4\t+5',
            b'9004\t2\t in "the" middle ""x"" \t1\t1\t007',
            b"9005\t1\tfirst\t1\t1\t1",
            b"9005\t1\tfirst\t1\t1\t1",
            b"9005\t1\tlater line\t1\t1\t2",
            b'9006\t1\t""""\t1\t1\t"',
            b'9007\t1\t"cut off\t1\t1\t1',
            b"",
            b"  ",
            b"\t\t\t\t\t",
            b"9008\t\tno topic\t1\t1\tn/a",
            b"9009\t1\tseven\t1\t1\t1\t",
            b"9010\t1\tfraction\t3.5\t1\t1",
            b"9011\t1\ttoo large\t1\t9999999999\t1",
            b"9012\t1\tpadded\t1\t1\t 1",
            b"99999999999999999999\t1\thuge id\t1\t1\t1",
            encode_line(*unchanged),
            encode_line(*regraded[:5], 1),
            encode_line(*null_text_essay[:5], 9),
        ],
        ("b.tsv", 1): [
            header,
            b"9001\t2\tlater file\t1\t1\t1",
            encode_line(*rewritten[:2], "new  bkie", 1, 1, 7),
        ],
        ("early file.tsv", 0): [
            header,
            b"9005\t1\tstale\t1\t1\t1",
            encode_line(*ungraded[:5], None),
        ],
        ("c.tsv", 2): [header, encode_line(*newly_graded[:5], 4)],
        ("header only.tsv", 2): [header],
        ("other.tsv", 3): [
            b'"a\tb"\tcaf\xe9\tc\td',
            b"1\t3000000000\t1e5\t",
            b"2\t1\t-.5\t",
            b"x",
        ],
    }
    rows = [
        (file_name, line_number, content, START_TIME + timedelta(days=day))
        for (file_name, day), lines in files.items()
        for line_number, content in enumerate(lines, 1)
    ]
    return [*rows, ("no header.tsv", 2, b"9020\t1\ttext\t1\t1\t1", START_TIME)]


def _build_new_essays(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        START_TIME,
        START_TIME - timedelta(microseconds=1),
        START_TIME + timedelta(days=3),
        START_TIME.replace(year=1969),
    ]
    rows = [
        (5000 + i, 1, 1 + i % 2, text, timestamps[i % 5])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (5100 + topic, 1, topic, _generate_text(rng), START_TIME)
        for topic in (3, 4, 5, 6, 99)
    ]
    rows += [
        (5200, revision, 1, _generate_text(rng), START_TIME - timedelta(days=revision))
        for revision in (5, 1, 2)
    ]
    rows += [(5300, 1, 1, "withdrawn zzz", START_TIME), (5300, 2, 99, None, None)]
    rows += [(5400, 1, 2, "sent again and again zzz", START_TIME)] * 15
    rng.shuffle(rows)
    return rows


def _build_word_vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    words = "the be bike ride road hill wheel lake ship fish café cot have ,".split()
    vectors = {word: rng.normal(size=300).tolist() for word in words}
    return [
        *vectors.items(),
        ("Bike", vectors["bike"]),
        ("BIKE", vectors["bike"]),
        ("water", [0.0] * 300),
    ]


def _build_archive() -> tuple[list[tuple], list[tuple]]:
    """Build feature rows and labels for a skewed topic with more rows than features, a constant-score topic,
    a single-row topic and a test-only topic. One count feature is all zero, and one is the sum of two others.
    """
    rng = np.random.default_rng(2)
    mixing_matrix = rng.normal(size=(12, 300))
    rows, labels = [], []
    for i, topic in enumerate([1] * 520 + [2] * 30 + [3] * 8 + [4] * 4 + [5]):
        essay_id, latent = 7 * i - 70, rng.normal(size=12)
        caps, person, *other_counts = rng.poisson(2, 7).tolist()
        counts = [
            int(200 + 40 * latent[0]),
            0,
            caps,
            person,
            caps + person,
            *other_counts,
        ]
        for embedding, scale in [("w2v", 0.01), ("glove", 30.0)][
            : 1 if i % 41 == 5 else 2
        ]:
            vector = scale * (latent @ mixing_matrix + rng.normal(size=300) + 1)
            rows.append((essay_id, embedding, topic, *counts, vector.tolist()))
        split = "test" if topic == 4 or (topic != 5 and i % 4 == 0) else "train"
        score = (
            0.3
            if topic == 3
            else latent[0] * 0.6 + latent[1] * 0.5 + rng.normal() * 0.5
        )
        if i % 53 != 9:
            labels.append((essay_id, split, None if i % 47 == 3 else score))

    short_vector = [0.5] * 299
    invalid_vectors = [
        None,
        [],
        short_vector,
        [*short_vector, None],
        [*short_vector, float("nan")],
        [*short_vector, float("inf")],
        [-np.inf, *short_vector],
    ]
    rows += [
        (9000 + i, "w2v", 1, *[1] * 10, vector)
        for i, vector in enumerate(invalid_vectors)
    ]
    rows += [
        (9000, "glove", 1, None, *[1] * 9, [0.5] * 300),
        (9001, "glove", 1, *[0] * 10, [0.0] * 300),
    ]
    rows += [
        (9010, "w2v", 1, *[0] * 10, [0.01] * 300),
        (9010, "glove", 2, *[0] * 10, [1.0] * 300),
    ]
    labels += [(9000 + i, "train", 1.0) for i in range(12)]
    return rows, labels[::-1]


def _build_score_log() -> list[tuple]:
    widths = (10, 25, 50, 100, 200, 300)
    networks = [
        f"NN_{name}_{a}_{b}"
        for name in ("w2v", "glove")
        for a in widths
        for b in widths
        if a + b > 35
    ]
    return [(name, 0.5, 0.6) for name in networks] + [
        ("LR_w2v", 0.4, 0.7),
        ("LR_w2v", None, 0.5),
        ("LR_w2v", 0.9, 0.5),
        ("LR_w2v", 0.1, None),
        ("LR_glove_1", None, None),
        ("LR_glove_1", None, None),
        ("LR_glove_", 0.2, 0.1),
        ("SVM_w2v_1e-05", 0.9, 0.9),
        ("SVM_glove_1.0", 0.9, 0.9),
        ("lr_glove", 0.1, 0.1),
        ("NN_w2vx_10_10", 0.1, 0.1),
        ("LR", 0.1, 0.1),
        (' odd, "name"\n', 1e-300, 1 / 3),
    ]
