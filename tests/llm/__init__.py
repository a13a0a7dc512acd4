"""Tests for the corpus operators. All texts, credentials, personal data and chats in them are synthetic."""
