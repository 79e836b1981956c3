"""Test the CLI jobs end to end, from web pages to tokens. All pages, hosts and insults are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import create_docs_df, words
from tickloom.llm.jobs import JOBS, main
from tickloom.llm.portions import SMALL_BATCH_CONFIG
from tickloom.llm.queries import resolve_tokenizer_path
from tickloom.llm.saved_models import load_chain, save_model
from tickloom.llm.token_files import read_token_files
from tickloom.llm.url_filter import UrlModel
from tickloom.session import settings


@pytest.fixture
def command(spark, tmp_path):
    """Yield a CLI runner that expands ``~`` to the test's temporary directory."""
    with settings(spark, SMALL_BATCH_CONFIG):
        yield lambda line: main(line.replace("~", str(tmp_path)).split())


@pytest.mark.parametrize("job", JOBS)
def test_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__.replace("_", "-"), "--help"])
    assert "PATH" in capsys.readouterr().out


def test_chained_jobs_convert_pages_to_clean_tokens(spark, tmp_path, command):
    def write_parquet(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))

    rng = random.Random(2)
    first, second, benchmark_text = (" ".join(words(rng, 80)) for _ in range(3))
    texts = [
        "by rule",
        "by trees",
        "zonk",
        first,
        first,
        f"{first} more",
        f"{second} {first}",
        benchmark_text,
    ]
    urls = [
        "http://b.test/",
        "http://a.test/1234567890/1234567890",
        *["http://a.test/"] * 6,
    ]
    pages = [
        (n, url, f"<nav>Home</nav><article>{text}</article>")
        for n, (url, text) in enumerate(zip(urls, texts))
    ]
    write_parquet("pages", pages, "page_id long, url string, html string")
    write_parquet(
        "urls", [(urls[1], True), (urls[2], False)] * 30, "url string, blocked boolean"
    )
    write_parquet(
        "rules", [("block", "b.test", None)], "verdict string, host string, path string"
    )
    labelled = [(n, f"x{n}" + " zonk" * (n % 2), n % 2) for n in range(60)]
    write_parquet("labels", labelled, "doc_id long, text string, rude int")
    write_parquet("items", [(1, benchmark_text)], "item_id long, text string")
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    bpe_path = resolve_tokenizer_path("byte_bpe_50k.json")

    command("fit-url-filter --labelled ~/urls --model ~/trees.json")
    command(
        "fit-toxicity --documents ~/labels --labels ~/labels --categories rude --model ~/chain.json"
    )
    command(
        "filter-urls --pages ~/pages --rules ~/rules --model ~/trees.json --output ~/1"
    )
    command("extract-articles --pages ~/1 --output ~/2")
    command(
        "filter-toxic --documents ~/2 --model ~/chain.json --categories rude --output ~/3"
    )
    command("dedup-exact --documents ~/3 --output ~/4")
    command("dedup-near --documents ~/4 --output ~/5")
    command("dedup-passages --documents ~/5 --output ~/6")
    command("decontaminate --documents ~/6 --benchmark ~/items --output ~/clean")
    command(f"encode --documents ~/clean --model {model_path} --output ~/encoded")
    command(f"decode --encoded ~/encoded --model {model_path} --output ~/decoded")
    command(f"count-tokens --documents ~/clean --model {model_path} --output ~/counts")
    command(
        f"pack-tokens --documents ~/clean --tokenizer {bpe_path} --end-id 0 --output ~/tokens"
    )

    decoded, encoded, counts = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("decoded", "encoded", "counts")
    )
    assert dict(decoded.collect()) == {4: first, 6: f"{second} "}
    assert {row.doc_id: len(row.ids) for row in encoded.collect()} == dict(
        counts["doc_id", "n_tokens"].collect()
    )
    assert sorted(
        row.doc_id
        for row in read_token_files(spark, str(tmp_path / "tokens")).collect()
    ) == [4, 6]


def test_rejects_existing_output_and_wrong_model_type(spark, tmp_path, command):
    create_docs_df(spark, [(1, "text")]).write.parquet(str(tmp_path / "docs"))
    with pytest.raises(AnalysisException, match="already exists"):
        command("dedup-exact --documents ~/docs --output ~/docs")
    path = str(tmp_path / "model.json")
    save_model(spark, UrlModel({}, []), path)
    with pytest.raises(FileExistsError):
        save_model(spark, UrlModel({}, []), path)
    with pytest.raises(FileNotFoundError, match="no ClassifierChain"):
        load_chain(spark, path)
