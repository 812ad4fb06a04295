"""Spatial analysis of stations and boundaries."""
