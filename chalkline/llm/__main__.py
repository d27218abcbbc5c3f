"""Command-line interface for the corpus operators: ``python -m chalkline.llm JOB FOLDER``."""

from chalkline.cli import main
from chalkline.llm import queries

JOBS = (
    queries.suffix_array_dedup,
    queries.hilbert_shards,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.token_file_index,
    queries.nearest_embeddings,
    queries.packed_pieces,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
