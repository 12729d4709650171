"""``python -m touchline.llm QUERY DATA_DIR`` runs a corpus query from the command line."""

from touchline.cli import main
from touchline.llm import queries

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.document_quality,
    queries.document_toxicity,
    queries.document_fingerprints,
    queries.near_duplicate_classes,
    queries.repeated_substrings,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.document_shards,
)

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
