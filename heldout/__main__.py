"""Command line for the jobs that save their output: ``python -m heldout JOB TABLES_DIR [OUT_DIR]``.

Runs under ``spark-submit`` as well; the session comes from the launcher's
configuration, and ``spark.checkpoint.dir`` must name a folder shared by all
executors. For ``word_count_text_files`` the second argument is a path or
glob of plain text files.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from heldout.plans import corpus, model, terms

JOBS = {
    "trigram_model": model.trigram_model,
    "fold_counts_step": model.fold_counts_step,
    "corpus_total": model.corpus_total,
    "class_parameters_step": model.class_parameters_step,
    "probability_step": model.probability_step,
    "sort_report_step": model.sort_report_step,
    "resume_from_counts": model.resume_from_counts,
    "resume_from_parameters": model.resume_from_parameters,
    "upsert_fold_counts": corpus.upsert_fold_counts,
    "saved_stage_validation": corpus.saved_stage_validation,
    "word_count": terms.word_count,
    "word_count_text_files": terms.word_count_text_files,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="heldout", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder of tables (or text files for word_count_text_files)")
    parser.add_argument("out_dir", nargs="?", help="new output folder; a fresh shared folder by default")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"heldout-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.input, args.out_dir)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
