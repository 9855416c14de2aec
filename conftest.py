"""Test fixtures shared by every test folder."""

pytest_plugins = ["tests.fixtures"]
