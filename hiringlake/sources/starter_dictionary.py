"""A small seed dictionary of technologies for bootstrapping a new lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from hiringlake import schemas
from hiringlake.functions.expressions import nested_literal

# Widely used technologies by category. Each name is its own alias.
_NAMES_BY_CATEGORY = {
    "Languages": "C#, C++, Clojure, Elixir, Haskell, Java, JavaScript, Kotlin, OCaml, PHP, Python, "
    "Ruby, Rust, Scala, SQL, Swift, TypeScript",
    "Web": ".NET, Angular, Django, FastAPI, Flask, GraphQL, gRPC, Laravel, Next.js, Node.js, "
    "React, Ruby on Rails, Spring Boot, Svelte, Tailwind, Vue",
    "Apps": "Android, Flutter, iOS, React Native",
    "Storage": "Cassandra, ClickHouse, DynamoDB, Elasticsearch, MongoDB, MySQL, PostgreSQL, Redis, "
    "SQLite",
    "Data": "Airflow, BigQuery, Databricks, dbt, Flink, Kafka, pandas, Snowflake, Spark",
    "Learning": "CUDA, JAX, PyTorch, scikit-learn, TensorFlow",
    "Operations": "Ansible, AWS, Azure, Docker, Google Cloud, Grafana, Kubernetes, Linux, "
    "Prometheus, Terraform",
}

# Alternative spellings as (alias, canonical name, category).
_OTHER_ALIASES = [
    ("amazon web services", "AWS", "Operations"),
    ("dotnet", ".NET", "Web"),
    ("gcp", "Google Cloud", "Operations"),
    ("golang", "Go", "Languages"),
    ("k8s", "Kubernetes", "Operations"),
    ("nodejs", "Node.js", "Web"),
    ("postgres", "PostgreSQL", "Storage"),
    ("pyspark", "Spark", "Data"),
    ("rails", "Ruby on Rails", "Web"),
]


def starter_entries(spark: SparkSession) -> DataFrame:
    """Return the seed entries as a DataFrame with the ``tech_aliases`` schema."""
    canonical_aliases = [
        (name, name, category)
        for category, names in _NAMES_BY_CATEGORY.items()
        for name in names.split(", ")
    ]
    schema = schemas.RAW_TABLES["tech_aliases"]
    entries = [
        dict(zip(schemas.column_names(schema), (index, *entry, True)))
        for index, entry in enumerate(canonical_aliases + _OTHER_ALIASES)
    ]
    return spark.range(1).select(
        inline(nested_literal(entries, f"array<struct<{schema}>>"))
    )
