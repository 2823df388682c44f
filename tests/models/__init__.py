"""Tests of :mod:`tonewire.models`."""
