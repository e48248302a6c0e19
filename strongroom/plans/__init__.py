"""Declarative data model: table layouts, event schemas, and the plans that map events to vault tables."""
