"""Tests for the roamledger package."""
