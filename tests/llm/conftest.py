"""The session and folders of the other tests."""

from tests.conftest import data_root, scratch, spark
