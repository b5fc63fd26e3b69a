"""Tests for the library. All patients, notes and orders in the test data are synthetic."""
