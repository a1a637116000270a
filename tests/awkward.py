"""Generates a small dataset with as many edge cases as the tables' key constraints allow.

All data is synthetic, including the malformed text and bytes. Each table is shuffled across
several files so that duplicates and adjacent offsets land in different batches.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import Message, at, write_data_dir

FILES_PER_TABLE = 2

# The last two words sort differently in UTF-8 and UTF-16.
WORDS = [
    *["the"] * 12,
    *[
        "a",
        "a",
        "A",
        "",
        "",
        "b,c",
        "(d)",
        "e,1)",
        "tab\tbed",
        "no\xa0break",
        "line\nend",
        "cr\r",
    ],
    *["caf\xe9", "cafe\u0301", "\u039f\u0394\u039f\u03a3", "\u0130z", "42"],
    *["\u2028", "\ufeff", "\ufffd", "\U0001f600"],
]
PARTITIONS = [
    *[
        ("chat.main", 0),
        ("chat.main", 1),
        ("chat.main", -1),
        ("chat.side", 0),
        ("Chat.Main", 0),
    ],
    *[
        ("shop.cart", 7),
        ("shop.cart", 2**31 - 1),
        ("plain", 0),
        ("a/b", 0),
        ("a,b", 1),
        ("", 0),
    ],
]
EMPTY_PARTITIONS = [("chat.main", 2), ("silent", 0)]
GROUPS = [
    ("alpha", "chat.main,shop.cart,chat.main,", "smallest", 5, 1),
    ("beta", "chat.main,silent, plain", "SmallesT", 1, 1),
    ("Beta", "plain,a/b", "largest", 7, 0),
    ("gamma", "chat.side,Chat.Main,plain", " smallest", None, 2**31 - 1),
    ("delta", "shop.cart,gone", "\u017fmallest", 2**31 - 1, None),
    ("", "chat.side", None, -3, 1),
    ("idle", ",,", "smallest", 0, -1),
    ("blank", None, None, None, None),
]
MALFORMED_RECORDS = [
    *[
        None,
        "",
        "plain,0",
        "plain,0,1,",
        ",0,1",
        "a/b,0,1",
        "plain,-1,1",
        "plain,1234567890,1",
    ],
    *["plain,0,", "plain,0,1\n", "plain,0, 1", "plain,0,\u0661", "plain,0," + "9" * 19],
]
UNEXPECTED_NODES = [
    *[("/offsets", "0"), ("/offsets/chat.main", "x"), ("/offsets/chat.main/00", "5")],
    *[
        ("/offsets/chat.main/lock", None),
        ("/offsets/chat.main/0/owner", "9"),
        ("/other/t/0", "1"),
    ],
    *[
        ("/offsets/gone/0", "3"),
        ("/offsets/silent/0", "4"),
        ("/offsets/plain/1\n", "2"),
    ],
]
MALFORMED_PAIRS = [
    "",
    "(a,1) ",
    " (a,1)",
    "(a,1",
    "(a,)",
    "(a,+1)",
    "(a,12345678901)",
    "(a,1)\n",
    "(1)",
]
BYTE_FRAGMENTS = [
    *[
        b"ok",
        b" ",
        b" ",
        b"\x00",
        b"\xef\xbb\xbf",
        b"\xef\xbf\xbd",
        b"\xc3\xa9",
        b"\xc3",
        b"\x80",
    ],
    *[
        b"\xe2\x82",
        b"\xf0\x9f\x98",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xf4\x90\x80\x80",
        b"\xff",
    ],
]


def write_edge_case_tables(
    data_dir: Path, seed: int = 0, one_hour: bool = False
) -> None:
    rng = Random(seed)
    log = [
        message
        for partition in PARTITIONS
        for message in _random_partition_messages(rng, *partition)
    ]
    if one_hour:
        hour = timedelta(hours=1)
        log = [
            m._replace(appended_at=at(0) + (m.appended_at - at(0)) % hour) for m in log
        ]
    offsets = {
        partition: [m.msg_offset for m in log if m[:2] == partition]
        for partition in PARTITIONS
    }
    tables = {
        "log_messages": _add_duplicates(rng, log),
        "wire_records": _add_duplicates(rng, _random_wire_records(rng)),
        "topic_partitions": PARTITIONS[1:] + EMPTY_PARTITIONS,
        "consumer_groups": GROUPS,
        "offset_nodes": _random_offset_nodes(rng, offsets),
        "offset_commits": _add_duplicates(rng, _random_commits(rng, offsets)),
        "batch_ranges": _add_duplicates(rng, _random_batch_ranges(rng, offsets)),
        "word_state": [("the", 2**31 - 1), ("", -(2**31)), ("a", -1), ("old word", 0)],
        "text_files": [
            (f"dir {n % 3}/{n}", at(n * 9000), _random_file_text(rng))
            for n in range(40)
        ],
        "socket_lines": [(n, _time(rng), _random_text(rng) or "") for n in range(120)],
        "saved_pairs": [
            (n % 3, f"part-{n % 2}", n, _random_pair(rng)) for n in range(120)
        ],
        "documents": [
            (n, _random_file_text(rng), ["en", "EN", None][n % 3], "", 0)
            for n in range(30)
        ],
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        for file_index in range(FILES_PER_TABLE):
            write_data_dir(data_dir, **{name: shuffled[file_index::FILES_PER_TABLE]})


def _add_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 4) + [rng.choice(rows)] * 30


def _random_text(rng: Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice([None, "", " ", "   "])
    words = rng.choices(WORDS, k=rng.randint(1, 6))
    return " ".join([*words, f"rare{rng.randrange(200)}" * rng.randint(0, 1)])


def _random_file_text(rng: Random) -> str | None:
    line_endings = ["\n", "\r\n", "\r", "\n\r", ""]
    lines = [
        (_random_text(rng) or "") + rng.choice(line_endings)
        for _ in range(rng.randrange(5))
    ]
    return None if rng.random() < 0.1 else "\ufeff" * rng.randrange(3) + "".join(lines)


def _time(rng: Random) -> datetime:
    """Return a random timestamp, covering bursts, batch boundaries, another day and pre-1970."""
    start = rng.choices(
        [at(0), at(86_400), datetime(1969, 12, 31, 23, 55)], [20, 1, 1]
    )[0]
    second = rng.choice([3, 421, 60 * rng.randrange(15), rng.randrange(900)])
    return start + timedelta(seconds=second, microseconds=rng.choice([0, 0, 1, -1]))


def _random_partition_messages(
    rng: Random, topic: str, partition_no: int
) -> list[Message]:
    offset = rng.choice([0, 0, -20, 2**32 - 9, 2**52 - 30])
    messages = []
    for _ in range(rng.choice([1, 25, 140]) if topic != "chat.main" else 140):
        appended_at = _time(rng)
        delay = rng.choice([None, 0, 1, 120, 120.000001, -120, -120.000001, 10**9])
        created_at = None if delay is None else appended_at - timedelta(seconds=delay)
        content = (
            rng.choice([None, "", "k", "K", "other"]),
            _random_text(rng),
            created_at,
        )
        if messages and rng.random() < 0.15:
            content = rng.choice(messages)[3:6]
        messages.append(Message(topic, partition_no, offset, *content, appended_at))
        offset += rng.choices([1, 2, 64, 65, 300_000], [120, 2, 1, 1, 1])[0]
    return messages


def _random_wire_records(rng: Random) -> list[tuple]:
    def random_bytes() -> bytes | None:
        fragments = rng.choices(BYTE_FRAGMENTS, k=rng.randrange(5))
        return None if rng.random() < 0.2 else b"".join(fragments)

    return [
        ("wire", n % 2, n, random_bytes(), random_bytes(), _time(rng))
        for n in range(200)
    ]


def _random_nearby_offset(rng: Random, offsets: list[int]) -> int:
    return rng.choice(offsets) + rng.choices([0, 1, -70, 2**33], [12, 4, 1, 1])[0]


def _random_offset_nodes(rng: Random, offsets: dict) -> list[tuple]:
    malformed_values = [None, "", " 7", "-1", "1" * 19]
    nodes = []
    for topic, partition_no in rng.sample(PARTITIONS, len(PARTITIONS) - 2):
        stored_offset = (
            f"{_random_nearby_offset(rng, offsets[topic, partition_no]):03d}"
        )
        data = rng.choice(malformed_values) if rng.random() < 0.25 else stored_offset
        nodes.append((f"/offsets/{topic}/{partition_no}", data))
    return nodes + UNEXPECTED_NODES


def _random_commits(rng: Random, offsets: dict) -> list[tuple]:
    partitions = rng.choices(PARTITIONS + EMPTY_PARTITIONS, k=250)
    records = [
        f"{t},{p:02d},{_random_nearby_offset(rng, offsets.get((t, p), [0]))}"
        for t, p in partitions
    ]
    group_names = [group[0] for group in GROUPS[:4]] + ["unlisted"]
    commit_ids = rng.sample(
        [*range(-50, 400), *range(2**40, 2**40 + 50)], 250 + len(MALFORMED_RECORDS)
    )
    return [
        (commit_id, rng.choice(group_names), _time(rng), record)
        for commit_id, record in zip(
            commit_ids, records + MALFORMED_RECORDS, strict=True
        )
    ]


def _random_batch_ranges(rng: Random, offsets: dict) -> list[tuple]:
    ranges = []
    for group_name in ["alpha", "beta", "", "unlisted"]:
        for partition in rng.sample(PARTITIONS + EMPTY_PARTITIONS, 5):
            partition_offsets = offsets.get(partition, [0])
            until = partition_offsets[0]
            for batch_no in sorted(
                rng.sample(range(4085, 4110), rng.choice([1, 12, 20]))
            ):
                start = (
                    _random_nearby_offset(rng, partition_offsets)
                    if rng.random() < 0.2
                    else until
                )
                until = start + rng.randint(-1, 9)
                if rng.random() < 0.1:
                    until = _random_nearby_offset(rng, partition_offsets)
                finished = rng.choices([True, False, None], [6, 1, 1])[0]
                ranges.append(
                    (
                        group_name,
                        batch_no,
                        _time(rng),
                        *partition,
                        start,
                        until,
                        finished,
                    )
                )
    return ranges


def _random_pair(rng: Random) -> str:
    count = rng.choice(
        ["1", "007", "-0", "-1", "-2147483648", "2147483647", "9999999999"]
    )
    pair = f"({rng.choice(WORDS)},{count})"
    return rng.choice(MALFORMED_PAIRS) if rng.random() < 0.2 else pair
