"""Small test datasets. All names, quotes and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.sources.tables import SCHEMAS

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EMOJI = "\N{GRINNING FACE}"

EDGE_CASE_LINES = [
    "Ann Lee\t Time, TIME and tide; time's up!",
    "Ann Lee\twell-known 18th a1b2c3d4 wait...[We]",
    "Ann Leo\ttime flies",
    "Ann Leo\ttime flies",
    "Ann Lee \ttime flies like arrows",
    "Ann\tTime flies, like arrows!",
    "Ann\x01\tsorts before the tab",
    "no tab on this line",
    "",
    " ",
    "\t",
    "\t\t",
    "\t\t\tonly tabs before",
    "\tempty author",
    "X\tsingle letter",
    "\N{LATIN SMALL LETTER E WITH ACUTE}\tsingle letter of two bytes",
    "Xi\tfour",
    "Mute\t",
    "Tiny\ta an the 1234",
    "Tab\tBed\tlast field",
    "Trail\tsome words\t",
    "Q\tR\thidden",
    "Zo\xeb\tcaf\xe9 na\xefve stra\xdfe \N{KELVIN SIGN}elvin",
    "Zoe\N{COMBINING DIAERESIS}\ttime flies like arrows",
    "ann lee\tleft\x0bright top\x0cdown near\xa0here",
    "Next\x85\tline\x85ends\N{LINE SEPARATOR}fuse\x85",
    f"{EMOJI}\tsmile smile smile",
    f"Ann{EMOJI}\tsmile",
    "Ann\N{REPLACEMENT CHARACTER}\tsorts before the emoji",
    f"{BOM}Marked\tbyte order mark",
    "NULL\tnull None",
    "Arrow=>\tDown=>\tpoints down",
    "List\tword : \t1, other\tlooks like entries",
    "Sum\t : 7\tlooks like totals",
    '"Quoted", Name\t"double" \\back\\slash',
]

EDGE_CASE_FILES = {
    "line ends.txt": b"\xef\xbb\xbfBom\tfirst\r\nCr\tsecond\rLf\tthird\n\n\r\nEnd\tfourth",
    "bytes+50%.tsv": (
        b"Ba\xffd\tab\xff\xfecd\n\xf0\x9f\x98\x80\temoji\nCut\xe2\x82\t\xed\xa0\x80half\n"
    ),
    "twice[1]": b"\xef\xbb\xbf\xef\xbb\xbfMarks\tonly the first goes\n",
    "drop-10:00": b"Clock\tcolon\n",
    "edited": b"Editor\tstale checksum\n",
    ".edited.crc": b"crc\x00\x00\x00\x02\x00\x00\x00\x00\x00",
    "empty": b"",
    "only mark": b"\xef\xbb\xbf",
    "_skip": b"Hidden\tunderscore\n",
    "_skip=1": b"Hidden\tunderscore and equals\n",
    ".skip": b"Hidden\tleading point\n",
    "sub/deeper": b"Hidden\tsubfolder\n",
    "_spark_metadata/0": b"Hidden\tno log of a stream\n",
    "year=2024/deeper": b"Hidden\tpartition\n",
}

MALFORMED_WORD_LINES = [
    *["Ann Lee\ttime"] * 3,
    *[""] * 2,
    "Tab\tBed\tlast",
    f"{EMOJI}\tsmile",
    f"{BOM}Marked\tbyte",
    "X\tshort",
    "Ann Lee\tTIME",
    "Ann Lee\ttime ",
    "Ann Lee\ttime\x85",
    "Ann Lee\ttim",
    "Ann Lee time",
    "Ann Lee\ttime : \t2",
]

MALFORMED_COUNT_LINES = [
    *["Ann Lee\ttime : \t2"] * 2,
    "Ann Leo\ttime : \t007",
    "Ann Leo\tnever : \t0",
    "Tab\tBed\tlast : \t9999999999",
    "\tan : \t1",
    "X\tshort : \t1",
    "Colon : \t1\tword : \t3",
    f"{EMOJI}\tsmile : \t3",
    "Ann Lee\tTIME : \t2",
    "Ann Lee\ttime : \t-2",
    "Ann Lee\ttime : \t",
    "Ann Lee\ttime : \t2 ",
    "Ann Lee\ttime : \t2\N{LINE SEPARATOR}",
    "Ann Lee\ttime : \t12345678901",
    "Ann Lee\t",
    "Torn\t",
    "Other\t : 4",
    "Comma\tone, two",
    "no tab",
    "",
]

WATCH_PHRASES = [
    None,
    "",
    "a an",
    "time",
    "TIME, time",
    "time flies",
    "Time -- flies!",
    "smile smile",
    "unheard time",
    "baba bebe",
    "baba",
]

START_TIME = datetime(2024, 1, 1)
VOCABULARY = ["".join(letters) for letters in product("bdkmt", "aeo", repeat=2)]


def random_lines(n_lines, seed=1):
    """Generate skewed lines: one author and one word each account for about a third of the data."""
    rng = random.Random(seed)
    authors = ["Prolific Penman"] * 8 + [
        f"Writer {name.title()}" for name in VOCABULARY[:16]
    ]
    weights = [1 / rank**1.4 for rank in range(1, len(VOCABULARY) + 1)]
    return [
        f"{rng.choice(authors)}\t {' '.join(rng.choices(VOCABULARY, weights, k=rng.randrange(15)))}"
        for _ in range(n_lines)
    ]


def make_line_rows(lines):
    """Build ``quote_lines`` rows, grouped into seven-line files that arrive out of order."""
    rows = []
    for line_index, line in enumerate(lines):
        file_index = line_index // 7
        landed_at = START_TIME + timedelta(
            days=file_index * 13 % 45, hours=23, minutes=59
        )
        feed = [None, "north", "south"][file_index % 3]
        rows.append(
            (
                line_index - 3,
                feed,
                f"file-{file_index}",
                line_index * 100,
                landed_at,
                line,
            )
        )
    return rows


def make_record_rows():
    rng = random.Random(2)
    pairs = [line.split("\t") for line in random_lines(120, seed=3)]
    pairs += [
        (None, "baba bebe unsigned"),
        (None, "entirely unknown words"),
        (None, "no"),
        (None, None),
        ("", "empty name"),
        ("X", "short name"),
        (EMOJI, "smile"),
        (f"{BOM}Marked", "byte order mark"),
        ("Two\r\nLines", "first\r\nsecond\tthird"),
        ("Tab\tBed", ""),
        ("Silent", None),
    ]
    day = timedelta(days=1)
    delays = [
        day / 100,
        day / 100,
        day,
        day + timedelta(microseconds=1),
        9 * day,
        -day,
        None,
    ]
    rows = []
    for quote_id, (author, text) in enumerate(pairs):
        received_at = START_TIME + rng.choice([0, 1, 6, 7, 8, 14, 35, 42]) * day
        delay = delays[quote_id % len(delays)]
        posted_at = None if delay is None else received_at - delay
        rows.append((quote_id, author, text, posted_at, received_at))
    rows.append((-1, "Epoch", "clock never set", datetime(1970, 1, 1), START_TIME))
    rows += rows[::9] + [rows[0]] * 60
    rng.shuffle(rows)
    return rows


def make_edit_rows():
    rng = random.Random(4)
    rows = []
    for edit_id, line in enumerate(random_lines(80, seed=5)):
        author, text = (rng.choice([field] * 5 + [None]) for field in line.split("\t"))
        quote_id = rng.choice([1, rng.randrange(30), rng.randrange(500, 505)])
        operation = rng.choice(["put"] * 5 + ["delete"] * 2 + ["PUT", "merge", None])
        rows.append(
            (
                edit_id,
                quote_id,
                operation,
                author,
                text,
                START_TIME + timedelta(rng.randrange(4)),
            )
        )
    return rows + rows[::7]


def make_edge_case_tables():
    lines = (
        EDGE_CASE_LINES
        + random_lines(300)
        + ["Echo Chamber\tsame five words said again"] * 160
    )
    lines.append(
        "Slip Pen\t" + "winter " * 40 + "winner " * 20 + "wintr winters winder wander"
    )
    lines.append("Long Winded\t" + " ".join(VOCABULARY * 8))
    saved_count_rows = [(1, i, line) for i, line in enumerate(MALFORMED_COUNT_LINES)]
    saved_count_rows += [
        (-2, 0, "Ann Lee\ttime : \t5"),
        (3, 0, f"{BOM}Marked\tbyte : \t1"),
        (4, 0, ""),
    ]
    records = make_record_rows()
    return {
        "quote_lines": make_line_rows(lines),
        "quote_files": [
            *EDGE_CASE_FILES.items(),
            ("not packed.gz", b"Plain\tjust text\r\n\nlast"),
        ],
        "quote_records": records,
        "quote_edits": make_edit_rows(),
        "saved_word_lines": [
            (i % 2, i, line) for i, line in enumerate(MALFORMED_WORD_LINES)
        ],
        "saved_count_lines": saved_count_rows,
        "watch_phrases": list(enumerate(WATCH_PHRASES)),
        "documents": [(doc_id, row[1], row[2]) for doc_id, row in enumerate(records)],
    }


def write_table(path, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_collection(directory, **tables):
    """Write every table in ``SCHEMAS`` as Parquet; tables not provided are written empty."""
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def write_files(directory, files):
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
    return str(directory)


def write_lines(directory, lines, name="lines.txt"):
    return write_files(
        directory, {name: "".join(f"{line}\n" for line in lines).encode()}
    )
