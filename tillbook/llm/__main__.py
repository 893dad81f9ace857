"""Command-line interface for the corpus queries."""

import argparse
from tillbook.llm import queries

_COMMANDS = [
    queries.quality_scores,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_lines,
    queries.repeated_spans,
    queries.benchmark_leaks,
    queries.bpe_round_trip,
    queries.token_file_checksums,
    queries.balanced_shards,
]
