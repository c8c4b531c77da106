"""Declarative banking data model: table schemas, column defaults and integrity constraints."""
