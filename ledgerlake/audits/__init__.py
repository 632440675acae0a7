"""Data quality audits of warehouse loads, inconsistencies and their impact on reported figures."""
