"""Command line: run a corpus query by name."""

from staycourse.catalog import get_module_queries
from staycourse.cli import OPTIONS, build_parser, main
from staycourse.llm import queries

CORPUS_OPTIONS = {
    "tokenizer_path": (
        "--tokenizer",
        {
            "help": "a tokenizers JSON file (default: word_bpe_49k.json in TOKENIZER_DIR)"
        },
    ),
    "order": (
        "--order",
        {"type": int, "help": "length of the longest n-grams (default: 3)"},
    ),
}

if __name__ == "__main__":
    main(
        parser=build_parser(
            "staycourse.llm", get_module_queries(queries), OPTIONS | CORPUS_OPTIONS
        )
    )
