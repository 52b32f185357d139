"""Main-text extraction from HTML with a recurrent block labeller, based on Leonhardt, Anand and Khosla (2020)."""

from matchloom.llm.extraction.labeller import extract_main_text, fit_labeller

__all__ = ["extract_main_text", "fit_labeller"]
