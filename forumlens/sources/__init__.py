"""Readers and writers: landed tables, API pages, comment trees and stage files."""
