"""Spatial analysis of visitor flow: geometries, neighbourhoods, zones and movements."""
