"""Prepare a text corpus for training language models: extract, label, deduplicate, decontaminate, mix and shard."""
