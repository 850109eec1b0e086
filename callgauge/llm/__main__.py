"""Command-line entry point for the corpus queries: `python -m callgauge.llm <query>`."""

from callgauge.cli import build_query_parser, main
from callgauge.llm import queries

PARSER = build_query_parser(
    "callgauge.llm",
    [
        queries.document_languages,
        queries.toxicity_scores,
        queries.personal_data,
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
        queries.benchmark_contamination,
        queries.source_mix,
        queries.shard_assignment,
        queries.formatted_chats,
        queries.nearest_vectors,
    ],
)

if __name__ == "__main__":
    main(parser=PARSER)
