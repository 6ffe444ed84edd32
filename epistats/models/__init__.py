"""Forecasting and estimation models. Fitting is distributed; only coefficients are collected."""
