"""Tests for the live crawl, using a stub HTTP transport. All URLs are synthetic."""

import io
import json
from pathlib import Path

import pytest

from faunaflow.cli import main


@pytest.fixture
def log(tmp_path) -> Path:
    return tmp_path / "requests.log"


@pytest.fixture
def transport(log):
    """Serve two pages that link to each other and list twelve moves, one of which returns 404."""
    routes = {f"doc/{id}": {"id": id, "name": f"m{id}"} for id in range(11)}
    for url, next_url, ids in [
        ("first", "second", range(6)),
        ("second", "first", range(6, 12)),
    ]:
        routes[url] = {
            "count": 12,
            "next": next_url,
            "results": [{"url": f"doc/{id}"} for id in ids],
        }

    def get(url: str) -> tuple[int, str]:
        with log.open("a") as log_file:
            log_file.write(f"{url}\n")
        return (200, json.dumps(routes[url])) if url in routes else (404, "Not Found")

    return get


@pytest.fixture
def catalogs(spark):
    rows = [("move", "first"), ("stat", "gone")]
    return spark.createDataFrame(rows, "kind string, catalog_url string")


def test_cli_handles_unreachable_catalog(spark, tmp_path, capsys):
    # "nowhere" is not an HTTP URL, so no request is sent.
    common_args = ["--work", str(tmp_path), "--catalog", "move", "nowhere"]
    main(["check-catalogs", *common_args])
    assert "declared_count" in capsys.readouterr().out
    main(
        ["crawl", "--run-id", "1", "--landing", str(tmp_path / "landing"), *common_args]
    )
    assert not list(tmp_path.glob("landing/*"))
