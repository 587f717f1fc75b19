"""Tests for the corpus operators. All texts, URLs and vectors in these tests are synthetic."""
