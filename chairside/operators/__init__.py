"""Reusable distributed operators: ordering and paging, valid change streams, ordered folds."""
