"""Shared helpers for the tests of the training-data operators."""

from tests.conftest import spark, tmp_folder
