"""Corpus fixtures for comparing each job against its brute-force reference implementation."""

from __future__ import annotations

import pytest

from tests.llm.corpora import generate_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"), **generate_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["awkward", "empty", "sf0.01"])
def corpus(request, awkward_folder, empty_folder, samples) -> str:
    """Parametrize a test over the edge-case corpus, an empty corpus and a realistic sample."""
    synthetic_corpora = {"awkward": awkward_folder, "empty": empty_folder}
    return synthetic_corpora.get(request.param) or str(samples / request.param)
