"""Tests of :mod:`tonewire.operators`."""
