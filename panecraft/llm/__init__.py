"""Operators for preparing language-model training data: filtering, de-duplication,
decontamination, scoring, tokenised output and packing of text documents."""
