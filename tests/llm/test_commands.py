"""Tests for the text CLI commands, including chaining each job's output into the next."""

import pytest

from clickloom.cli import build_parser, main
from clickloom.llm.commands import COMMANDS
from clickloom.llm.queries import get_tokenizer_path
from tests.llm.support import table
from tests.support import collect_sorted


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser(COMMANDS).parse_args([name, "--help"])
    assert "--output" in capsys.readouterr().out


def test_chained_commands_convert_pages_to_token_ids(spark, tmp_path):
    pages = [
        ("http://good.example/", "<nav>Menu</nav><p>Hello world"),
        ("http://bad.example/", "<p>Spam"),
    ]
    table(spark, "url string, html string", pages).write.parquet(f"{tmp_path}/0")
    rules_df = table(
        spark,
        "host string, path string, action string",
        [("bad.example", "/", "block")],
    )
    rules_df.write.parquet(f"{tmp_path}/rules")
    tokenizer_arg = f"--tokenizer={get_tokenizer_path('byte_bpe_50k.json')}"
    steps = (
        ("filter-urls", f"--rules={tmp_path}/rules"),
        ("extract",),
        ("count-tokens", tokenizer_arg),
    )
    for i, step in enumerate([*steps, ("tokenize", tokenizer_arg)]):
        main(
            [*step, f"--path={tmp_path}/{i}", f"--output={tmp_path}/{i + 1}"], COMMANDS
        )
    result_df = spark.read.parquet(f"{tmp_path}/4")
    assert collect_sorted(result_df, "host", "n_tokens", "token_ids") == [
        ("good.example", 2, [15496, 995])
    ]
