"""Tests for access log parsing, using the standard library's URL decoding as the reference."""

import re
from urllib.parse import unquote_plus

from nearshelf.plans import logs
from nearshelf.sources.tables import CONSOLE_LINES
from tests.support import assert_same_rows, read_rows, collect_dicts

ACCESS_LOG_PATTERN = re.compile(
    r'INFO: +([^ ]+):\d+ - "GET ([^ ]+) HTTP/[^ ]+" (\d{3}) .+', re.DOTALL
)


def decode_query_param(query_string):
    value = next(
        (
            pair[len("query=") :]
            for pair in query_string.split("&")
            if pair.startswith("query=")
        ),
        None,
    )
    if value is None or "%" in re.sub("%[0-9a-fA-F]{2}", "", value):
        return None
    return unquote_plus(value, errors="replace")


def test_parse_access_log(spark, data_dir):
    expected = {}
    for line in read_rows(data_dir, CONSOLE_LINES):
        if match := ACCESS_LOG_PATTERN.fullmatch(line.pop("message") or ""):
            path, _, query_string = match[2].partition("?")
            request = {
                "peer": match[1],
                "path": path,
                "query": decode_query_param(query_string),
                "http_status": int(match[3]),
            }
            expected[line["process_id"], line["line_no"]] = line | request
    assert expected
    assert_same_rows(
        collect_dicts(logs.parse_access_log(spark, data_dir)), list(expected.values())
    )
