"""Small sample tables for tests. All names, posts and model replies are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hiringlake import schemas
from hiringlake.operators.dictionary import Boundary, AliasMatcher
from hiringlake.operators.silver import with_run_date
from hiringlake.operators.threads import HIRING_ACCOUNT, HIRING_TITLE

FILLER = " ".join(["word"] * 50)

ALIASES = {
    "postgres": "PostgreSQL",
    "postgresql": "PostgreSQL",
    "c": "C",
    "c++": "C++",
    "c#": "C#",
    ".net": ".NET",
    "react": "React",
    "react native": "React Native",
    "node.js": "Node.js",
    "spring-boot": "Spring Boot",
    "go": "Go",
    "r": "R",
    "größe": "Größe",
}


def arrow_table(schema: str, rows) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schemas.RAW_TABLES.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a raw table name."""
    return spark.createDataFrame(arrow_table(schema, rows))


def evaluate(spark: SparkSession, column_fn, values, data_type: str = "string") -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = table(spark, f"place int, value {data_type}", enumerate(values)).coalesce(1)
    return [
        result
        for _, result in sorted(df.select("place", column_fn(df.value)).collect())
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def entries(aliases: dict[str, str]) -> list[tuple]:
    return [
        (position, *pair, "Tools", True)
        for position, pair in enumerate(aliases.items())
    ]


def dictionary(
    spark: SparkSession,
    aliases: dict[str, str] = ALIASES,
    boundary: Boundary = Boundary.WORD,
) -> AliasMatcher:
    return AliasMatcher.from_entries(
        table(spark, "tech_aliases", entries(aliases)), boundary
    )


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def story(story_id: int, created: str | None) -> tuple:
    return str(story_id), HIRING_ACCOUNT, f"{HIRING_TITLE} ({story_id})", created


def hit(
    hit_id, thread_id, posted: str, seen: str | None = None, body: str | None = "Acme"
) -> tuple:
    """Build a top-level comment row, padded to job post length unless ``body`` is None or empty."""
    text = body and f"{body}<p>{FILLER}"
    epoch = int(parse_utc(posted).timestamp())
    return (
        str(hit_id),
        thread_id,
        thread_id,
        "ann",
        None,
        text,
        epoch,
        parse_utc(seen or posted),
    )


def record(post_id, text: str | None, day: str, created: str | None = None) -> tuple:
    return post_id and str(post_id), "ann", text, created, f"jobs_{day}-00-00-00.json"


def dated_records(spark: SparkSession, *records: tuple) -> DataFrame:
    return with_run_date(table(spark, "bronze_posts", records))


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> Path:
    for name in schemas.RAW_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return output_dir


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all raw tables with many nulls, duplicates, ties, bad values and a hot key each."""
    rng = random.Random(seed)
    posts = _generate_bronze_posts(rng)
    return {
        "story_hits": _STORIES,
        "thread_checkpoints": _CHECKPOINTS,
        "tech_aliases": entries(ALIASES) + _EDGE_CASE_ENTRIES,
        "bronze_posts": posts,
        "comment_hits": _generate_comment_hits(rng),
        "search_pages": _generate_search_pages(rng),
        "thread_documents": _generate_thread_documents(rng),
        "bronze_files": _generate_bronze_files(rng, posts),
        "model_replies": _generate_model_replies(rng, posts),
        "post_labels": [
            (str(post_id), *rng.choices(["One", "Other", "", None], k=3))
            for post_id in range(150)
        ],
        "identity_labels": [
            (
                label_id,
                post[0],
                rng.choice([1, 2, None]),
                rng.choice(["R1", "R2", None]),
            )
            for label_id, post in enumerate(posts[::2])
        ],
    }


_STORIES = [
    story(1, "2025-11-03T16:00:00Z"),
    story(2, "2025-12-01T16:00:00Z"),
    story(10, "2025-12-01T16:00:00Z"),
    story(3, "2026-01-02"),
    story(4, None),
    story("05", "2025-10-01T16:00:00Z"),
    story("not a number", ""),
    ("6", HIRING_ACCOUNT.title(), HIRING_TITLE, "2026-01-05T16:00:00Z"),
    ("7", HIRING_ACCOUNT, None, "2026-01-05T16:00:00Z"),
]

_CHECKPOINTS = [
    ("1", "2025-11-10 12:00:00.5+02:00"),
    ("2", "2025"),
    ("3", "2026-01-04"),
    ("4", None),
    ("99", "not set"),
]

_EDGE_CASE_ENTRIES = [
    (100, "GO", "Golang", None, False),
    (101, "react", None, "Web", True),
    (102, "", "Blank", "Web", True),
    (103, "rust ", "Rust", "Web", None),
    (104, "++", "Plus", "Web", True),
    (105, "pg", "PostgreSQL", None, True),
    (106, "zamtal", "Zamtal", "Web", False),
]

_COMPANIES = ["Acme"] * 4 + "acme;Acme (YC);Béta;İnci ΟΔΟΣ;𝐀lpha;ｚeta;;Unknown".split(
    ";"
)
_SEGMENTS = (
    "Software Engineer;Senior Backend Engineer;Product Manager;Founder's Office Lead;SRE Engineer;"
    "Jr Developer - Maps;- Engineer;Engineering;http://a.example/lead;Remote - senior only;"
    "staff_engineer;Internal SWE\r;ONSITE;hybrid;WFH;$120-160k;€90,500 to €70,000;£50k–$60k;"
    "$40-80/hr;$100k - 150kg $10k-20K"
).split(";")
_MENTIONS = (
    "Postgres;PG;C++;C++17;a++b;C#;ASP.NET;React Native;node.js;nodexjs;Spring Boot;spring-boot;"
    "Go;R&D;résumé;GRÖßE;rust dev;Zamtal;Newtool"
).split(";")
_DAYS = [
    "2026-01-03"
] * 4 + "2026-01-04 2025-12-31 2025-10-01 2025-09-30 2025-07-15".split()
_EPOCHS = [None, 0, -5, 10**15, -(10**15)]


def _generate_text(rng: random.Random) -> str:
    separator = rng.choice([" | "] * 5 + ["\xa0|\t", " — ", " - ", " – "])
    header = separator.join(
        [rng.choice(_COMPANIES), *rng.choices(_SEGMENTS, k=rng.randrange(5))]
    )
    stack = ", ".join(rng.sample(_MENTIONS, rng.randrange(6)))
    filler = " ".join(["word"] * rng.choice([0, 35, 40, 60, 60, 60]))
    return f"{rng.choice([''] * 8 + ['At ', chr(10)])}{header}\n{stack}\n{filler}"


def _generate_html(rng: random.Random) -> str | None:
    suffix = rng.choice(
        ["", "<p>R&amp;amp;D &lt; 9", "&lt;i&gt;x", "<script>a</script>b"]
    )
    return rng.choice(
        [_generate_text(rng).replace("\n", "<p>") + suffix] * 8 + ["", None]
    )


def _generate_bronze_posts(rng: random.Random) -> list[tuple]:
    texts = [_generate_text(rng) for _ in range(160)]
    texts += [texts[0]] * 80 + ["", " ", None, None]
    filenames = [f"jobs_{day}-0{hour}-00-00.json" for day in _DAYS for hour in (0, 1)]
    filenames += "jobs_2025-02-30.json old.json jobs_2026-01-03.json.tmp jobs_2026-01-03.json".split()
    times = [
        "2026-01-02T10:00:00",
        "2026-01-02T11:00:00",
        "2026-02-30T10:00:00",
        "17",
        "",
        None,
    ]
    ids = [*map(str, range(300)), *[None] * 20, ""]
    authors = [None, "", "marsabyel_hq", *(f"user{i}" for i in range(1, 150))]
    posts = [
        tuple(map(rng.choice, (ids, authors, texts, times, filenames)))
        for _ in range(400)
    ]
    return posts + posts[:20]


def _generate_comment_hits(rng: random.Random) -> list[tuple]:
    start_dates = {1: "2025-11-03", 2: "2025-12-01", 3: "2026-01-02", 10: "2025-12-01"}
    hits = []
    for hit_id in range(100, 400):
        thread_id = rng.choice([1, 1, 2, 2, 3, 3, 3, 4, 5, 6, 10, None])
        thread_start = parse_utc(start_dates.get(thread_id, "2026-01-01"))
        posted_at = thread_start + timedelta(hours=12 * rng.randrange(70))
        author = rng.choice([None, "", "ann", "Ann", f"user{hit_id}"])
        delays = [timedelta(hours=hours) for hours in (0, 1, 48, 120)] + [
            timedelta(2, 0, 1)
        ]
        for delay in rng.sample(delays, rng.choice([1, 1, 2, 3])):
            parent = rng.choice(
                [thread_id] * 12 + [hit_id - 1] * 3 + [hit_id + 1, hit_id, 9, None]
            )
            shifted_epoch = (
                int(posted_at.timestamp()) + rng.choice([0, 0, 0, 3, 9]) * 86_400
            )
            epoch = rng.choice([shifted_epoch] * 30 + _EPOCHS)
            bodies = rng.choice([None, "", _generate_html(rng)]), _generate_html(rng)
            hits.append(
                (
                    str(hit_id),
                    thread_id,
                    parent,
                    author,
                    *bodies,
                    epoch,
                    posted_at + delay,
                )
            )
    return hits + hits[:30]


def _generate_search_pages(rng: random.Random) -> list[tuple]:
    pages = []
    for response_id in range(300):
        comment = {
            "objectID": str(response_id),
            "parent_id": 3,
            "text": 'a "b" é',
            "Author": "x",
        }
        page = {
            "hits": rng.choice([[comment, {}]] * 9 + [[], None, [None], [1], "none"])
        }
        page["nbPages"] = rng.choice([1, 2, 2, 3, 3, 9, "3", 2.5, None])
        body = json.dumps(page)
        body = rng.choice(
            [body] * 16 + [body[:-1], body + " x", f"[{body}]", "{}", "", None]
        )
        thread_id = rng.choice(["3"] * 9 + [None])
        status = rng.choice([200] * 18 + [503, None])
        fetched_at = parse_utc("2026-01-05") + timedelta(seconds=rng.randrange(2))
        page_no = rng.choice([-1, 0, 0, 1, 1, 2, 3])
        pages.append(
            (
                response_id,
                rng.randrange(40),
                thread_id,
                page_no,
                fetched_at,
                status,
                body,
            )
        )
    return pages


def _generate_thread_documents(rng: random.Random) -> list[tuple]:
    def generate_child():
        epoch = rng.choice([1767225600, *_EPOCHS])
        return rng.choice(
            [(rng.choice([7, None]), "ann", _generate_html(rng), epoch)] * 5 + [None]
        )

    child_lists = [None, [], *([generate_child() for _ in range(6)] for _ in range(8))]
    return [
        (rng.randrange(4), parse_utc("2026-01-05"), children)
        for children in child_lists
    ]


def _generate_bronze_files(rng: random.Random, posts: list[tuple]) -> list[tuple]:
    files = []
    for i in range(40):
        records = [
            {
                "id": rng.choice([post[0], 5]),
                "text": rng.choice([post[2], _generate_text(rng)]),
            }
            | rng.choice([{}, {"author": "bob", "created_at": "2020", "extra": [1]}])
            for post in rng.sample(posts, 3)
        ]
        array = json.dumps(records, indent=4)
        single = json.dumps(records[0])
        invalid = [
            "",
            "[]",
            "[null]",
            "7",
            array[:-2],
            array + "]",
            f"{single},{single}",
        ]
        dated_names = ["jobs_2026-01-03-09.json", "jobs_2026-01-09.json"]
        name = rng.choice(dated_names * 3 + ["a.json", "a"])
        files.append(
            (f"from_{i}/{name}", rng.choice([array] * 9 + [single] * 2 + invalid))
        )
    return files


def _generate_model_replies(rng: random.Random, posts: list[tuple]) -> list[tuple]:
    replies = []
    for request_id in range(400):
        payload = {
            "roles": rng.choice(
                [["Staff SWE", "", "engineer"]] * 6 + [[], None, "SWE", [None]]
            ),
            "tech_stack": [*rng.choices(_MENTIONS, k=5), " NEWTOOL\t"],
            "location": rng.choice(["Remote", " ACME\t", "zamtal"] * 3 + [None, 5]),
            "company": rng.choice(["Acme", "Acme", "", None]),
        }
        reply = json.dumps(
            dict(rng.sample(list(payload.items()), rng.choice([3, 4, 4])))
        )
        reply = rng.choice(
            [f" {reply}\n"] * 16 + [reply + " Done.", repr(payload), "", None]
        )
        replied_at = parse_utc(rng.choice(_DAYS)) + timedelta(
            hours=rng.choice([-1, 0, 5, 71, 72])
        )
        error = rng.choice([None] * 12 + ["timed out"])
        replies.append((request_id, rng.choice(posts)[0], replied_at, reply, error))
    return replies
