"""Command line: run one named job over a table folder and write its result.

    python -m answerscope list
    python -m answerscope run top_words_by_corpus --root /data/qa --out /reports/top_words
    python -m answerscope run answer_loop --root /data/qa --out /reports/results --model-host http://llm:11434
    python -m answerscope export --root /data/qa --out /reports/today
    python -m answerscope stream persist_validated --kafka broker:9092 --topic validated_topic \
        --work hdfs:///shared/persist --root /data/qa

Jobs are the functions of ``answerscope.plans`` taking ``(spark, root)``;
the model-calling jobs also need ``--model-host``. Output is Parquet unless
``--format`` says otherwise; an existing output folder is never replaced
unless ``--overwrite`` is given. ``export`` writes the text corpora, the
ranked word files, the checked records and the rejected messages.
"""

from __future__ import annotations

import argparse
import inspect
import uuid

from answerscope.plans import authorship, exports, followups, history, pipeline, questions, streams, topics, vocabulary

_MODULES = (vocabulary, questions, topics, streams, followups, history, authorship, pipeline)
_MODEL_JOBS = {"generate_answers_batch", "answer_loop", "answer_requests_with_model", "compare_prompt_styles"}


def jobs() -> dict:
    """Every public plan function whose first two parameters are ``spark, root``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen subcommand."""
    parser = argparse.ArgumentParser(prog="answerscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the input tables")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet")
    run.add_argument("--overwrite", action="store_true")
    run.add_argument("--model-host", help="chat server for the model-calling jobs")
    run.add_argument("--prefix", default="", help="text to put before each question for the model")
    run.add_argument("--kafka", help="bootstrap servers for the messages that the job sends; needs the spark-sql-kafka package")
    run.add_argument("--work", help="shared folder for what the job sends and remembers")
    run.add_argument("--stopword-file", help="plain stopword file for the vocabulary rankings that accept one")
    export = sub.add_parser("export", help="write corpora, word rankings, checked records and rejected messages")
    export.add_argument("--root", required=True, help="folder holding the input tables")
    export.add_argument("--out", required=True, help="new output folder")
    stream = sub.add_parser("stream", help="run one streaming job until stopped")
    stream.add_argument("job", choices=_stream_jobs())
    source = stream.add_mutually_exclusive_group()
    source.add_argument("--kafka", help="bootstrap servers to read and send by; needs the spark-sql-kafka package")
    source.add_argument("--path", help="folder receiving topic records, or the question list, as Parquet files")
    stream.add_argument("--topic", help="Kafka topic name")
    stream.add_argument("--work", required=True, help="shared folder for checkpoint, state and outputs")
    stream.add_argument("--root", help="table folder: stopwords for word counts, stored answers to seed, last seq to number from")
    stream.add_argument("--results", help="work folder of persist_validated: its results skip admission")
    stream.add_argument("--model-host", help="chat server for answer_requests")
    stream.add_argument("--prefix", default="", help="text to put before each question for the model")
    stream.add_argument("--trigger", default="1 minute", help="micro-batch interval")
    stream.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)
    if args.command == "stream":
        _run_stream(args, parser)
        return

    if args.command == "export":
        from answerscope.session import build_session
        exports.write_all(build_session(app_name="answerscope-export"), args.root, args.out)
        return

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from answerscope.session import build_session
    spark = build_session(app_name=f"answerscope-{args.job}")
    extra = {}
    if args.job in _MODEL_JOBS:
        if not args.model_host:
            parser.error(f"{args.job} calls a model: pass --model-host")
        from answerscope.operators.inference import chat_client_factory
        extra["client_factory"] = chat_client_factory(args.model_host)
    given = {"stopword_file": args.stopword_file, "work": args.work, "prefix": args.prefix}
    if args.kafka:
        from answerscope.sources.topic_io import to_kafka
        given["send"] = to_kafka(args.kafka)
    for name, value in given.items():
        if value:
            if name not in inspect.signature(registry[args.job]).parameters:
                parser.error(f"{args.job} takes no {name.replace('_', ' ')}")
            extra[name] = value
    df = registry[args.job](spark, args.root, **extra)
    df.write.mode("overwrite" if args.overwrite else "errorifexists").format(args.format).save(args.out)


def _stream_jobs() -> tuple:
    from answerscope.streaming.jobs import STREAM_JOBS
    return STREAM_JOBS


def _run_stream(args, parser) -> None:
    from answerscope.session import build_session
    from answerscope.sources import tables, topic_io
    from answerscope.streaming import jobs as stream_jobs

    job = args.job
    if job == "admit_questions" and not (args.path and args.results):
        parser.error("admit_questions needs the question list (--path) and the result table (--results)")
    if job == "answer_requests" and not args.model_host:
        parser.error("answer_requests calls a model: pass --model-host")
    if not (args.kafka or args.path or job == "release_retries"):
        parser.error(f"{job} needs --kafka or --path")
    spark = build_session(app_name=f"answerscope-{job}")
    if job == "release_retries":
        records = spark.readStream.format("rate").load()  # only keeps the time
    elif job == "admit_questions":
        records = spark.readStream.schema("id long, question string, expected string").parquet(args.path)
    elif args.kafka:
        if not args.topic:
            parser.error("--kafka needs --topic")
        records = topic_io.kafka_stream(spark, args.kafka, args.topic, role=stream_jobs.JOB_TOPICS[job])
    else:
        records = topic_io.file_stream(spark, args.path)
    more = {}
    if args.kafka:
        more["send"] = topic_io.to_kafka(args.kafka)
    if args.root and job == "llm_word_counts":
        from answerscope.operators.vocabulary import stopword_words
        more["stopwords"] = stopword_words(tables.stopword_lines(spark, args.root))
    if args.root and job == "persist_validated":
        more["snapshot"] = tables.answered_snapshot(spark, args.root)
    if args.root and job == "validate_answers":
        more["last_seq"] = streams.last_seq(tables.topic(spark, args.root, "validated_topic"))
    if job == "answer_requests":
        from answerscope.operators.inference import chat_client_factory, with_prefix
        more["client_factory"] = with_prefix(chat_client_factory(args.model_host), args.prefix)
    if job == "admit_questions":
        results = stream_jobs.StreamPaths(args.results)
        more |= {"read_results": lambda s: stream_jobs.result_table(s, results), "run_id": uuid.uuid4().hex}
    stream_jobs.start(job, records, stream_jobs.StreamPaths(args.work), available_now=args.once,
                      processing_time=args.trigger, **more).awaitTermination()


if __name__ == "__main__":
    main()
