"""Tests for :mod:`tonewire.sources`."""
