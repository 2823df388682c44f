"""Tests for :mod:`tonewire`."""
